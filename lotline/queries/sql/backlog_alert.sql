WITH checks AS (
    SELECT DATE '2025-01-01' + clock::TIME AS run_at,
           date_trunc('hour', run_at) AS slot,
           (SELECT count(*) FROM unresolved_report) AS backlog
    FROM unnest(['07:10', '07:20', '07:30', '14:00']) AS times(clock)
), gated AS (
    SELECT *, backlog BETWEEN 1 AND 49 AND hour(run_at) IN (7, 14) AND minute(run_at) < 30 AS due FROM checks
)
SELECT *,
       due AND NOT EXISTS (FROM gated e WHERE e.due AND e.slot = g.slot AND e.run_at < g.run_at)
           AND NOT EXISTS (FROM outbox o WHERE o.slot = g.slot AND recipient = 'desk-00000@permits.example') AS queued
FROM gated g
