-- uses: detect_alerts, drop_late
-- Runs of an account's alerting minutes without a gap, with all transfers counted in them.
WITH a AS (
  SELECT account_id, window_start, count(*) AS alerts FROM detect_alerts GROUP BY ALL
), t AS (
  SELECT k.account_id, k.window_start, count(*) AS n, sum(coalesce(e.amount, 0)) AS total
  FROM drop_late k JOIN transfer_events e ON e.seq = k.seq GROUP BY ALL
), s AS (
  SELECT *, coalesce(lag(window_start) OVER w <> window_start - INTERVAL 1 MINUTE, true) AS fresh
  FROM a WINDOW w AS (PARTITION BY account_id ORDER BY window_start)
), i AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY account_id ORDER BY window_start) AS incident FROM s
)
SELECT account_id, min(window_start) AS incident_start, max(window_start) + INTERVAL 1 MINUTE AS incident_end,
       count(*) AS alerting_windows, CAST(sum(alerts) AS BIGINT) AS alerts, CAST(sum(n) AS BIGINT) AS tx_count,
       CAST(sum(total) AS DECIMAL(34, 6)) AS total_amount
FROM i JOIN t USING (account_id, window_start) GROUP BY account_id, incident
