-- uses: detect_alerts, drop_late
-- Alerting windows against all earlier windows of their account.
WITH w AS (
  SELECT k.account_id, k.window_start, count(*) AS tx_count, CAST(sum(coalesce(e.amount, 0)) AS DECIMAL(34, 6)) AS total_amount
  FROM drop_late k JOIN transfer_events e ON e.seq = k.seq GROUP BY ALL
), a AS (SELECT w.* FROM w SEMI JOIN detect_alerts USING (account_id, window_start))
SELECT a.account_id, a.window_start, a.tx_count, a.total_amount, count(w.tx_count) AS earlier_windows,
       count(*) FILTER (w.tx_count >= a.tx_count) AS earlier_as_busy, count(*) FILTER (w.total_amount >= a.total_amount) AS earlier_as_large
FROM a LEFT JOIN w ON w.account_id = a.account_id AND w.window_start < a.window_start
GROUP BY ALL
