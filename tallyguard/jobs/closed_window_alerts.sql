-- One alert per closed account window from its final kept count and total.
WITH v AS (
  SELECT seq, from_account_id, amount, epoch_us(event_time) AS us,
         epoch_us(event_time) // 60000000 * 60000000 AS ws
  FROM transfer_events WHERE from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM v
), k AS (
  SELECT * FROM c WHERE clock IS NULL OR clock < ws + 60000000
), f AS (
  SELECT CAST(from_account_id AS VARCHAR) AS account_id, ws, count(*) AS tx_count,
         CAST(sum(coalesce(amount, 0)) AS DECIMAL(34, 6)) AS total_amount
  FROM k GROUP BY 1, 2
)
SELECT account_id, make_timestamp(ws) AS window_start, tx_count, total_amount,
       CASE WHEN tx_count >= 5 THEN 'VELOCITY' ELSE 'AMOUNT' END AS reason
FROM f
WHERE ws + 60000000 <= (SELECT max(us) FROM v) AND (tx_count >= 5 OR total_amount >= 1000)
