SELECT * FROM open_projects SEMI JOIN base_permit USING (base_id) WHERE year(issued_at) > 2014
