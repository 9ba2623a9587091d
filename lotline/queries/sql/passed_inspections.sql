SELECT i.*
FROM inspection i JOIN inspection_type t USING (code)
WHERE t.is_final = 1 AND t.kind <> 1 AND i.result IN ('A', 'P') AND i.permit_no IS NOT NULL
