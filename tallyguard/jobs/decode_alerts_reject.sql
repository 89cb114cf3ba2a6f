-- uses: decode_alerts
-- Alert records (copies once) that give no decoded alert, raw.
SELECT r.partition, r."offset", make_timestamp(epoch_us(r."timestamp")) AS "timestamp", r.key, r.value
FROM (SELECT DISTINCT ON (partition, "offset") * FROM alert_records) r
ANTI JOIN decode_alerts d ON d.partition = r.partition AND d."offset" = r."offset"
