WITH edits AS (
    SELECT edited_at, received_at,
           EXISTS (FROM address_points a WHERE a.lookup_key = e.lookup_key) AS address_known,
           EXISTS (FROM parcel_shape WHERE pin = e.parcel_no) AS parcel_known
    FROM keyed_addresses e
    WHERE edit_id IS NOT NULL
)
SELECT edited_at::DATE AS edit_day,
       count(*) AS n_edits,
       count(*) FILTER (address_known) AS n_address_known,
       count(*) FILTER (parcel_known) AS n_parcel_known,
       count(*) FILTER (NOT address_known AND NOT parcel_known) AS n_neither,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS n_late
FROM edits
GROUP BY edit_day
