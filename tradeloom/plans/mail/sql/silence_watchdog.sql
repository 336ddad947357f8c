WITH arrivals AS (
    SELECT DISTINCT lower(sender) AS sender, received_at FROM report_mails WHERE received_at <= '2026-09-25 12:00:00'
), pauses AS (
    SELECT sender, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY sender ORDER BY received_at) AS silent_until,
           epoch(coalesce(silent_until, TIMESTAMP '2026-09-25 12:00:00') - received_at) AS idle_seconds
    FROM arrivals
)
SELECT sender, silent_from, silent_until, CAST(floor(idle_seconds / 86400) AS INTEGER) AS idle_days,
       silent_until IS NULL AS ongoing
FROM pauses WHERE idle_seconds > 72 * 3600
