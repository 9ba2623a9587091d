-- Every stored permit (edit_id is NULL) and every distinct edit, with its address key.
SELECT *,
       concat(addr_number, '-', '-' || nullif(trim(pre_dir, ' '), ''), street,
              '-', '-' || nullif(trim(post_dir, ' '), ''), city,
              CASE WHEN trim(zip, ' ') <> '' THEN zip ELSE '99999' END) AS lookup_key
FROM (SELECT * FROM base_permit UNION ALL BY NAME SELECT DISTINCT * FROM permit_edit)
