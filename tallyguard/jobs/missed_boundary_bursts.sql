-- uses: detect_alerts, drop_late
-- Bursts of up to a minute that meet a rule though none of the account's windows they touch has an alert.
WITH k AS (
  SELECT d.*, coalesce(e.amount, 0) AS amount FROM drop_late d JOIN transfer_events e ON e.seq = d.seq
), b AS (
  SELECT seq, account_id, event_time, window_start, min(event_time) OVER m AS burst_start, count(*) OVER m AS tx_count,
         CAST(sum(amount) OVER m AS DECIMAL(34, 6)) AS total_amount
  FROM k
  WINDOW m AS (PARTITION BY account_id ORDER BY event_time
               RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW)
)
SELECT seq, account_id, event_time, burst_start, tx_count, total_amount,
       CASE WHEN tx_count >= 5 THEN 'VELOCITY' ELSE 'AMOUNT' END AS reason
FROM b
WHERE (tx_count >= 5 OR total_amount >= 1000)
  AND NOT EXISTS (SELECT 1 FROM detect_alerts a WHERE a.account_id = b.account_id AND a.window_start <= b.event_time
                  AND a.window_start + INTERVAL 1 MINUTE > b.burst_start)
