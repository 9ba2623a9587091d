SELECT permit_no, count(request_id) AS n_finals FROM passed_inspections GROUP BY permit_no
