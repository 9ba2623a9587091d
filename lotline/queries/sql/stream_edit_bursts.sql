WITH gaps AS (
    SELECT *, edited_at > lag(edited_at) OVER (PARTITION BY base_id ORDER BY edited_at) + INTERVAL 10 MINUTE AS is_new
    FROM keyed_addresses
    WHERE edit_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY base_id ORDER BY edited_at) AS burst FROM gaps
)
SELECT base_id, min(edited_at) AS first_at, max(edited_at) AS last_at, count(*) AS n_edits,
       last(edit_id ORDER BY edited_at, edit_id) AS last_edit_id,
       last(lookup_key ORDER BY edited_at, edit_id) AS lookup_key
FROM numbered
GROUP BY base_id, burst
