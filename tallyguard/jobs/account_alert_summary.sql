-- uses: decode_alerts
-- Per account id as sent: alerts, distinct windows, alerts by reason, peaks, first and last window.
SELECT account_id, count(*) AS alerts, count(DISTINCT window_start) AS alert_windows,
       count(*) FILTER (WHERE reason = 'VELOCITY') AS velocity_alerts,
       count(*) FILTER (WHERE reason = 'AMOUNT') AS amount_alerts,
       max(tx_count) AS max_tx_count, max(total_amount) AS max_total_amount,
       min(window_start) AS first_window_start, max(window_start) AS last_window_start
FROM decode_alerts GROUP BY account_id
