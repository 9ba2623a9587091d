WITH nearest AS (
    SELECT pin, object_id, lookup_key, round(sqrt((s.x - c.x) ** 2 + (s.y - c.y) ** 2), 6) AS distance
    FROM parcel_centroids c
    JOIN winning_sites s ON s.x BETWEEN c.x - 501 AND c.x + 501 AND s.y BETWEEN c.y - 501 AND c.y + 501
    WHERE s.usable AND distance <= 500
    QUALIFY row_number() OVER (PARTITION BY pin ORDER BY distance, object_id DESC) = 1
)
SELECT pin, object_id, lookup_key, distance FROM parcel_centroids LEFT JOIN nearest USING (pin)
