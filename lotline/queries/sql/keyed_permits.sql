SELECT * EXCLUDE (edit_id, edited_at, received_at) FROM keyed_addresses WHERE edit_id IS NULL
