-- uses: detect_alerts, drop_late
-- All counted transfers of the account windows that have an alert, with running values.
WITH w AS (SELECT DISTINCT account_id, window_start FROM detect_alerts)
SELECT k.seq, k.account_id, k.window_start, e.transaction_id, e.to_account_id, e.amount, e.status, k.event_time,
       count(*) OVER r AS tx_count, CAST(sum(coalesce(e.amount, 0)) OVER r AS DECIMAL(34, 6)) AS total_amount,
       k.seq IN (SELECT seq FROM detect_alerts) AS alerted
FROM drop_late k JOIN w USING (account_id, window_start) JOIN transfer_events e ON e.seq = k.seq
WINDOW r AS (PARTITION BY k.account_id, k.window_start ORDER BY k.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
