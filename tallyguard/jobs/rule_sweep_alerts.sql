-- uses: parse_rule_settings
-- Per valid rule set: per-event alerts with its window size (lateness by that window, one clock) and thresholds.
WITH rs AS (
  SELECT rule_id, window_ms * 1000 AS size, velocity_threshold AS vt, amount_threshold AS amt_t
  FROM parse_rule_settings WHERE valid
), v AS (
  SELECT rs.*, e.seq, e.from_account_id, e.amount, epoch_us(e.event_time) AS us,
         epoch_us(e.event_time) // rs.size * rs.size AS ws
  FROM rs JOIN transfer_events e ON e.from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (PARTITION BY rule_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM v
), k AS (SELECT * FROM c WHERE clock IS NULL OR clock < ws + size),
r AS (
  SELECT rule_id, vt, amt_t, seq, CAST(from_account_id AS VARCHAR) AS account_id, make_timestamp(ws) AS window_start,
         count(*) OVER w AS tx_count, CAST(sum(coalesce(amount, 0)) OVER w AS DECIMAL(34, 6)) AS total_amount
  FROM k WINDOW w AS (PARTITION BY rule_id, from_account_id, ws ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT rule_id, seq, account_id, window_start, tx_count, total_amount,
       CASE WHEN tx_count >= vt THEN 'VELOCITY' ELSE 'AMOUNT' END AS reason
FROM r WHERE tx_count >= vt OR total_amount >= amt_t
