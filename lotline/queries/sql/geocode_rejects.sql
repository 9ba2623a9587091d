SELECT 'geocoder' AS application, *, TIMESTAMP '2025-01-01 07:10:00' AS run_at
FROM (SELECT 'base_permit' AS source,
             base_id::VARCHAR AS record_key,
             if(r.source = 'address' AND address_y IS NULL, 'missing_y', 'out_of_range') AS reason
      FROM resolved_locations r
      WHERE rejected
      UNION ALL
      SELECT 'parcel_shape', shape_id::VARCHAR, status
      FROM parcel_shape_load
      WHERE status IN ('unsupported', 'malformed') AND pin IN (SELECT parcel_no FROM pending_permits))
