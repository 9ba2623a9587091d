-- Percent-encoding first leaves only ASCII for lower() to change, so other letters keep their case.
WITH passed AS (
    SELECT lower(url_encode(rtrim(permit_no, ' '))) AS loose_no
    FROM inspection i
    JOIN inspection_type t ON lower(url_encode(rtrim(i.code, ' '))) = lower(url_encode(rtrim(t.code, ' ')))
    WHERE is_final = 1 AND kind <> 1 AND rtrim(result, ' ') IN ('A', 'a', 'P', 'p')
), still_open AS (
    SELECT base_id
    FROM permit_pairs ANTI JOIN passed ON loose_no = lower(url_encode(rtrim(permit_no, ' ')))
    WHERE in_force AND year(issued_at) > 2014
), loosened AS (
    SELECT base_id, geocoded_at,
           [lower(url_encode(rtrim(coalesce(value, ''), ' ')))
            FOR value IN [parcel_no, lookup_key, geocoded_parcel, geocoded_address]] AS texts
    FROM keyed_permits SEMI JOIN pending_permits USING (base_id)
), flagged AS (
    SELECT base_id,
           base_id NOT IN (SELECT base_id FROM still_open) AS loosely_closed,
           geocoded_at IS NOT NULL AND texts[1:2] = texts[3:4] AS loosely_current
    FROM loosened
)
SELECT * FROM flagged WHERE loosely_closed OR loosely_current
