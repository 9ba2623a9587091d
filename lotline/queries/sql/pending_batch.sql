SELECT * FROM pending_permits ORDER BY base_id LIMIT 1000
