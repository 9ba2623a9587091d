WITH starts AS (
    SELECT base_id, lookup_key, parcel_no, edited_at, edit_id
    FROM keyed_addresses
    QUALIFY [lookup_key, parcel_no] IS DISTINCT FROM
            lag([lookup_key, parcel_no]) OVER (PARTITION BY base_id ORDER BY edited_at NULLS FIRST, edit_id)
)
SELECT base_id, (row_number() OVER history)::INT AS version_no, lookup_key, parcel_no,
       edited_at AS valid_from, lead(edited_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY base_id ORDER BY edited_at NULLS FIRST, edit_id)
