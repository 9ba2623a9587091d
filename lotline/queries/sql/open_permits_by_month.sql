WITH months AS (
    SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS moment
), finals AS (
    SELECT permit_no, min(coalesce(inspected_at, TIMESTAMP '-infinity')) AS passed_at
    FROM passed_inspections
    GROUP BY permit_no
), pairs AS (
    SELECT DISTINCT base_id, m.issue_date AS master_date, a.issue_date AS assoc_date,
           least(m.co_date, m.void_date, a.void_date, f.passed_at, TIMESTAMP 'infinity') AS closed_at
    FROM base_permit
    LEFT JOIN master_permit m USING (base_id)
    LEFT JOIN assoc_permit a USING (base_id)
    LEFT JOIN finals f USING (permit_no)
), open_then AS (
    SELECT DISTINCT moment, base_id
    FROM months JOIN pairs ON closed_at >= moment
    WHERE year(CASE WHEN master_date < moment THEN master_date WHEN assoc_date < moment THEN assoc_date END) > 2014
), compared AS (
    SELECT moment, now.base_id AS is_open, earlier.base_id AS was_open
    FROM open_then now
    FULL JOIN (SELECT moment + INTERVAL 1 MONTH AS moment, base_id FROM open_then) earlier USING (moment, base_id)
)
SELECT moment::DATE AS as_of,
       count(is_open) AS n_open,
       count(is_open) FILTER (was_open IS NULL) AS n_entered,
       count(was_open) FILTER (is_open IS NULL) AS n_left
FROM months LEFT JOIN compared USING (moment)
GROUP BY moment
