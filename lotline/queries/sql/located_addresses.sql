-- Every stored permit and every edit, located as if it were pending.
WITH matched AS (
    SELECT k.base_id, k.edit_id, k.parcel_no, lookup_key,
           coalesce(a.x, 0) AS address_x, if(a.x IS NULL, 0, a.y) AS address_y,
           coalesce(c.x, 0) AS parcel_x, coalesce(c.y, 0) AS parcel_y,
           CASE WHEN a.x <> 0 THEN 'address' WHEN c.x <> 0 THEN 'parcel' ELSE 'none' END AS source,
           CASE WHEN a.x <> 0 THEN [a.x, a.y] WHEN c.x <> 0 THEN [c.x, c.y] ELSE [0, 0] END AS chosen
    FROM keyed_addresses k
    LEFT JOIN address_points a USING (lookup_key)
    LEFT JOIN parcel_centroids c ON c.pin = k.parcel_no
), snapped AS (
    SELECT * EXCLUDE (chosen), [TRY_CAST(round_even(value, 0) AS INT) FOR value IN chosen IF abs(value) < 1e10] AS whole
    FROM matched
)
SELECT * EXCLUDE (whole),
       list_count(whole) < 2 AS rejected,
       if(rejected, NULL, whole[1]) AS x,
       if(rejected, NULL, whole[2]) AS y
FROM snapped
