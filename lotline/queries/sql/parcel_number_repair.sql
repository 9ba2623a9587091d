SELECT base_id, parcel_no, count(DISTINCT s.pin) AS n_candidates, if(n_candidates = 1, min(s.pin), NULL) AS pin
FROM (FROM base_permit ANTI JOIN parcel_shape ON pin = parcel_no)
LEFT JOIN parcel_shape s
       ON upper(regexp_replace(s.pin, '[^a-zA-Z0-9]', '', 'g'))
          = nullif(upper(regexp_replace(parcel_no, '[^a-zA-Z0-9]', '', 'g')), '')
WHERE trim(parcel_no, ' ') <> ''
GROUP BY base_id, parcel_no
