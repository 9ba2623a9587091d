WITH offences(problem, key_value) AS (
    SELECT 'master_without_base', base_id::VARCHAR FROM master_permit ANTI JOIN base_permit USING (base_id)
    UNION ALL
    SELECT 'assoc_without_base', base_id::VARCHAR FROM assoc_permit ANTI JOIN base_permit USING (base_id)
    UNION ALL
    SELECT 'inspection_without_assoc', permit_no FROM inspection ANTI JOIN assoc_permit USING (permit_no)
    UNION ALL
    SELECT 'inspection_without_type', code FROM inspection ANTI JOIN inspection_type USING (code)
    UNION ALL
    SELECT 'parcel_without_shape', parcel_no
    FROM base_permit ANTI JOIN parcel_shape ON pin = parcel_no
    WHERE trim(parcel_no, ' ') <> ''
    UNION ALL
    SELECT 'number_in_several_bases', permit_no
    FROM assoc_permit
    QUALIFY count(DISTINCT base_id) OVER (PARTITION BY permit_no) > 1
)
SELECT problem, key_value, count(*) AS n_rows FROM offences WHERE key_value IS NOT NULL GROUP BY ALL
