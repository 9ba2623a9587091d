WITH first_passed AS (
    SELECT permit_no, min(inspected_at) AS passed_at FROM passed_inspections GROUP BY permit_no
)
SELECT base_id, count(DISTINCT permit_no) AS n_numbers, max(passed_at) AS closed_at
FROM permit_pairs
SEMI JOIN base_permit USING (base_id)
ANTI JOIN open_permits USING (base_id)
JOIN first_passed USING (permit_no)
WHERE in_force AND year(issued_at) > 2014
GROUP BY base_id
