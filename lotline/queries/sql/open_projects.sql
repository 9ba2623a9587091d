SELECT base_id, max(issued_at) AS issued_at
FROM permit_pairs ANTI JOIN passed_finals USING (permit_no)
WHERE in_force
GROUP BY base_id
