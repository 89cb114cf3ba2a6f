-- uses: detect_alerts, drop_late, late_transfers
-- Windows with late transfers: values as counted live, and with the late ones added.
WITH t AS (
  SELECT account_id, window_start, seq, false AS late FROM drop_late
  UNION ALL SELECT account_id, window_start, seq, true FROM late_transfers
), s AS (
  SELECT account_id, window_start, count(*) FILTER (NOT late) AS live_tx_count,
         CAST(coalesce(sum(coalesce(amount, 0)) FILTER (NOT late), 0) AS DECIMAL(34, 6)) AS live_total_amount,
         count(*) FILTER (late) AS late_transfers, count(*) AS tx_count,
         CAST(sum(coalesce(amount, 0)) AS DECIMAL(34, 6)) AS total_amount
  FROM t JOIN transfer_events USING (seq) GROUP BY ALL
)
SELECT *, (tx_count >= 5 OR total_amount >= 1000)
          AND (account_id, window_start) NOT IN (SELECT (account_id, window_start) FROM detect_alerts) AS missed_alert
FROM s WHERE late_transfers > 0
