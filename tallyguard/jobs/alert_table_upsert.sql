-- uses: detect_alerts
-- Per alerted account window: state of its latest alert (largest seq), alert count, first and last alert seq.
SELECT account_id, window_start, arg_max(tx_count, seq) AS tx_count, arg_max(total_amount, seq) AS total_amount,
       arg_max(reason, seq) AS reason, count(*) AS alert_count, min(seq) AS first_alert_seq, max(seq) AS last_alert_seq
FROM detect_alerts GROUP BY account_id, window_start
