-- uses: detect_alerts, drop_late
-- Alerting windows in which no update meets a rule once repeated deliveries are left out.
WITH k AS (
  SELECT d.seq, d.account_id, d.window_start, coalesce(e.amount, 0) AS amount,
         e.transaction_id IS NOT NULL AND row_number() OVER (
           PARTITION BY e.transaction_id, e.from_account_id, e.event_time ORDER BY d.seq) > 1 AS retry
  FROM drop_late d JOIN transfer_events e ON e.seq = d.seq
), net AS (
  SELECT account_id, window_start, count(*) OVER r >= 5 OR sum(amount) OVER r >= 1000 AS alerts
  FROM k WHERE NOT retry
  WINDOW r AS (PARTITION BY account_id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT account_id, window_start, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(34, 6)) AS total_amount,
       count(*) FILTER (retry) AS retries, count(*) FILTER (NOT retry) AS net_tx_count,
       CAST(coalesce(sum(amount) FILTER (NOT retry), 0) AS DECIMAL(34, 6)) AS net_total_amount
FROM k
WHERE (account_id, window_start) IN (SELECT (account_id, window_start) FROM detect_alerts)
  AND (account_id, window_start) NOT IN (SELECT (account_id, window_start) FROM net WHERE alerts)
GROUP BY account_id, window_start
