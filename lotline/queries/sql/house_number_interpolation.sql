WITH requests AS (
    SELECT base_id, TRY_CAST(addr_number AS INT) AS number,
           [city, street, coalesce(trim(pre_dir, ' '), ''), coalesce(trim(post_dir, ' '), ''),
            (number % 2)::VARCHAR] AS side
    FROM unmatched_permits
    WHERE regexp_full_match(addr_number, '[0-9]{1,9}')
), bracketed AS (
    SELECT base_id, r.number,
           first(object_id ORDER BY a.number DESC, object_id DESC) FILTER (a.number < r.number) AS lower_id,
           first(object_id ORDER BY a.number, object_id DESC) FILTER (a.number > r.number) AS upper_id
    FROM requests r JOIN street_anchors a USING (side)
    GROUP BY base_id, r.number
)
SELECT base_id, lower_id, upper_id,
       l.x + (u.x - l.x) * (b.number - l.number) / (u.number - l.number) AS x,
       l.y + (u.y - l.y) * (b.number - l.number) / (u.number - l.number) AS y
FROM bracketed b JOIN street_anchors l ON l.object_id = lower_id JOIN street_anchors u ON u.object_id = upper_id
