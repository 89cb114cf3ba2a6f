-- Suspicious running updates labelled VELOCITY (count >= 5) or AMOUNT.
WITH r AS (
  SELECT seq, CAST(from_account_id AS VARCHAR) AS account_id,
         make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start,
         count(*) OVER w AS tx_count,
         CAST(sum(coalesce(amount, 0)) OVER w AS DECIMAL(34, 6)) AS total_amount
  FROM transfer_events
  WHERE from_account_id IS NOT NULL
  WINDOW w AS (PARTITION BY from_account_id, epoch_us(event_time) // 60000000 ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN tx_count >= 5 THEN 'VELOCITY' ELSE 'AMOUNT' END AS reason
FROM r WHERE tx_count >= 5 OR total_amount >= 1000
