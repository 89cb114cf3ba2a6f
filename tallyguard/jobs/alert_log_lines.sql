-- uses: decode_alerts
-- One warning line per decoded alert: six-decimal total, ISO-8601 UTC window start.
SELECT partition, "offset",
       'FRAUD ALERT [' || reason || '] account=' || account_id || ' txCount=' || CAST(tx_count AS VARCHAR)
       || ' total=' || CAST(total_amount AS VARCHAR) || ' window=' || strftime(window_start, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(window_start) % 1000000 = 0 THEN ''
               WHEN epoch_us(window_start) % 1000 = 0 THEN '.' || lpad(CAST(epoch_us(window_start) % 1000000 // 1000 AS VARCHAR), 3, '0')
               ELSE '.' || lpad(CAST(epoch_us(window_start) % 1000000 AS VARCHAR), 6, '0') END
       || 'Z' AS line
FROM decode_alerts
