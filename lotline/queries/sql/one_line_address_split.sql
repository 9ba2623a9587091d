WITH lines AS (
    SELECT base_id, city, zip,
           regexp_extract(trim(regexp_replace(street, ' +', ' ', 'g'), ' '),
                          '(?s)^([0-9]+) (.+)$', ['number', 'rest']) AS line
    FROM base_permit
    WHERE coalesce(trim(addr_number, ' '), '') = ''
), without_unit AS (
    SELECT *, regexp_extract(line.rest, '(?s)^(.+?)( APT ([^ ]+)| #([^ ]*))?$', ['rest', 'tail', 'apt', 'hash']) AS u
    FROM lines
    WHERE line.number <> ''
), without_directions AS (
    SELECT *, regexp_extract(u.rest, '(?s)^(?:([NS][EW]?|[EW]) )?(.+?)(?: ([NS][EW]?|[EW]))?$',
                             ['pre', 'name', 'post']) AS d
    FROM without_unit
)
SELECT base_id, line.number AS addr_number, nullif(d.pre, '') AS pre_dir, d.name AS street,
       nullif(d.post, '') AS post_dir, if(u.tail <> '', concat(u.apt, u.hash), NULL) AS unit, object_id
FROM without_directions
LEFT JOIN address_points
       ON lookup_key = concat(line.number, '-', '-' || nullif(d.pre, ''), d.name, '-', '-' || nullif(d.post, ''), city,
                              CASE WHEN trim(zip, ' ') <> '' THEN zip ELSE '99999' END)
