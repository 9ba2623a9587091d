-- Every combination of a project's master and associated permits.
SELECT base_id,
       a.permit_no,
       coalesce(m.issue_date, a.issue_date) AS issued_at,
       coalesce(m.co_date, m.void_date, a.void_date) IS NULL AS in_force
FROM master_permit m FULL JOIN assoc_permit a USING (base_id)
