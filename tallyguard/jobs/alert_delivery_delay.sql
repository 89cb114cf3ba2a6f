-- uses: decode_alerts
-- Time from detection to the topic per hour; percentiles are delays that occurred.
WITH d AS (
  SELECT a.*, epoch_us(r."timestamp") - epoch_us(detected_at) AS us
  FROM decode_alerts a JOIN (SELECT DISTINCT partition, "offset", "timestamp" FROM alert_records) r USING (partition, "offset")
)
SELECT make_timestamp(epoch_us(detected_at) // 3600000000 * 3600000000) AS hour, count(*) AS alerts,
       quantile_disc(us, 0.5) AS median_us, quantile_disc(us, 0.95) AS p95_us, max(us) AS max_us
FROM d GROUP BY 1
