WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM site_edit
), winners AS (
    SELECT *
    FROM parsed
    WHERE edit_kind = 'delete'
       OR edit_kind = 'upsert' AND json_type(doc) = 'OBJECT'
          AND coalesce(json_type(doc, '$.x'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          AND coalesce(json_type(doc, '$.y'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, NULL::BIGINT AS edit_id FROM address_site ANTI JOIN winners USING (object_id)
UNION ALL
SELECT object_id, doc ->> 'house', doc ->> 'unit', doc ->> 'pre_dir', doc ->> 'street', doc ->> 'suffix_dir',
       doc ->> 'community', doc ->> 'zip', (doc ->> 'x')::DOUBLE, (doc ->> 'y')::DOUBLE, edit_id
FROM winners
WHERE edit_kind = 'upsert'
