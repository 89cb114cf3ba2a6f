-- uses: decode_alerts
-- Alerts and distinct account texts per UTC hour of detected_at and reason.
SELECT make_timestamp(epoch_us(detected_at) // 3600000000 * 3600000000) AS hour, reason,
       count(*) AS alerts, count(DISTINCT account_id) AS accounts
FROM decode_alerts GROUP BY 1, 2
