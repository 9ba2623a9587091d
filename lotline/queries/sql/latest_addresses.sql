SELECT *
FROM keyed_addresses
QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
