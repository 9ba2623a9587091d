WITH RECURSIVE land AS (
    SELECT pin FROM parcel_centroids WHERE pin <> 'RIGHT-OF-WAY'
), links AS (
    SELECT unnest([pin_a, pin_b]) AS a, unnest([pin_b, pin_a]) AS b
    FROM parcel_neighbours
    WHERE pin_a IN (SELECT pin FROM land) AND pin_b IN (SELECT pin FROM land)
), reached(pin, origin) AS (
    SELECT pin, pin FROM land
    UNION
    SELECT b, origin FROM reached JOIN links ON a = pin WHERE origin < b
)
SELECT pin, min(origin) AS block_pin, count(*) OVER (PARTITION BY min(origin)) AS n_parcels FROM reached GROUP BY pin
