SELECT DISTINCT
       recipient,
       'Permits need a location' AS subject,
       'Some permits match neither an address nor a parcel. The unresolved report lists them.' AS body,
       slot
FROM (SELECT *, date_trunc('hour', run_at) AS slot FROM backlog_check) ANTI JOIN outbox USING (recipient, slot)
WHERE recipient IS NOT NULL AND backlog BETWEEN 1 AND 49 AND hour(run_at) IN (7, 14) AND minute(run_at) < 30
