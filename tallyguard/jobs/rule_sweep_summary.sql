-- uses: parse_rule_settings
-- Per valid rule set: alerts by reason, alerting windows and accounts, and valid rows dropped as late.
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
), late AS (
  SELECT rule_id, count(*) FILTER (WHERE clock >= ws + size) AS late_rows FROM c GROUP BY rule_id
), r AS (
  SELECT rule_id, vt, amt_t, from_account_id, ws,
         count(*) OVER w AS tx_count, sum(coalesce(amount, 0)) OVER w AS total_amount
  FROM c WHERE clock IS NULL OR clock < ws + size
  WINDOW w AS (PARTITION BY rule_id, from_account_id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT rule_id, count(*) AS alerts, count(*) FILTER (WHERE tx_count >= vt) AS velocity_alerts,
         count(*) FILTER (WHERE tx_count < vt) AS amount_alerts,
         count(DISTINCT (from_account_id, ws)) AS alerting_windows, count(DISTINCT from_account_id) AS alerting_accounts
  FROM r WHERE tx_count >= vt OR total_amount >= amt_t GROUP BY rule_id
)
SELECT rs.rule_id, coalesce(a.alerts, 0) AS alerts, coalesce(a.velocity_alerts, 0) AS velocity_alerts,
       coalesce(a.amount_alerts, 0) AS amount_alerts, coalesce(a.alerting_windows, 0) AS alerting_windows,
       coalesce(a.alerting_accounts, 0) AS alerting_accounts, coalesce(late.late_rows, 0) AS late_rows
FROM rs LEFT JOIN a ON a.rule_id = rs.rule_id LEFT JOIN late ON late.rule_id = rs.rule_id
