-- For every slot, each permit is judged afresh by the best entry that had arrived by then.
WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM permit_edit
), slots AS (
    SELECT midnight + to_hours(unnest([7, 14])) AS slot FROM days
), entries AS (
    SELECT k.base_id, k.edit_id, k.edited_at, k.received_at,
           trim(k.parcel_no, ' ') <> '' AND coalesce(l.x, 0) = 0
               AND (b.geocoded_at IS NULL
                    OR [k.parcel_no, k.lookup_key] IS DISTINCT FROM [b.geocoded_parcel, b.geocoded_address]) AS stuck
    FROM keyed_addresses k
    JOIN located_addresses l ON l.base_id = k.base_id AND l.edit_id IS NOT DISTINCT FROM k.edit_id
    LEFT JOIN base_permit b ON b.base_id = k.base_id
    WHERE k.base_id IN (SELECT base_id FROM open_projects WHERE year(issued_at) > 2014)
), winners AS (
    SELECT slot, stuck
    FROM slots LEFT JOIN entries ON coalesce(received_at, slot) <= slot
    QUALIFY row_number() OVER (PARTITION BY slot, base_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
), counted AS (
    SELECT slot, count(*) FILTER (stuck) AS backlog, backlog BETWEEN 1 AND 49 AS due FROM winners GROUP BY slot
)
SELECT *, due AND NOT EXISTS (
    FROM outbox o WHERE recipient = 'desk-00000@permits.example' AND o.slot = c.slot
) AS queued
FROM counted c
