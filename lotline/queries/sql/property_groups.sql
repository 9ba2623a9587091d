WITH RECURSIVE named AS (
    SELECT base_id, 'address' AS kind, lookup_key AS value
    FROM keyed_permits
    WHERE trim(addr_number, ' ') <> '' AND trim(street, ' ') <> ''
    UNION ALL
    SELECT base_id, 'parcel', parcel_no FROM keyed_permits WHERE regexp_matches(parcel_no, '[0-9]')
), spokes AS (
    SELECT base_id AS a, min(base_id) OVER (PARTITION BY kind, value) AS b FROM named
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(base_id, origin) AS (
    SELECT base_id, base_id FROM base_permit
    UNION
    SELECT b, origin FROM reached JOIN links ON a = base_id WHERE origin < b
)
SELECT base_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS n_permits
FROM reached
GROUP BY base_id
