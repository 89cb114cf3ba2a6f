-- Per-event alerts: valid, not late (one clock), running count/total per account and minute, velocity 5 or amount 1000.
WITH v AS (
  SELECT seq, from_account_id, amount, epoch_us(event_time) AS us,
         epoch_us(event_time) // 60000000 * 60000000 AS ws
  FROM transfer_events WHERE from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM v
), k AS (
  SELECT * FROM c WHERE clock IS NULL OR clock < ws + 60000000
), r AS (
  SELECT seq, CAST(from_account_id AS VARCHAR) AS account_id, make_timestamp(ws) AS window_start,
         count(*) OVER w AS tx_count,
         CAST(sum(coalesce(amount, 0)) OVER w AS DECIMAL(34, 6)) AS total_amount,
         make_timestamp(us) AS detected_at
  FROM k
  WINDOW w AS (PARTITION BY from_account_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, account_id, window_start, tx_count, total_amount,
       CASE WHEN tx_count >= 5 THEN 'VELOCITY' ELSE 'AMOUNT' END AS reason, detected_at
FROM r WHERE tx_count >= 5 OR total_amount >= 1000
