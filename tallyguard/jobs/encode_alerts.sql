-- uses: alert_rows
-- Keyed alert-topic records: key = account id, value = six-field JSON with ISO-8601 UTC instants.
SELECT seq, account_id AS key,
       json_object('accountId', account_id,
                   'windowStart', strftime(window_start, '%Y-%m-%dT%H:%M:%S')
                     || CASE WHEN epoch_us(window_start) % 1000000 = 0 THEN ''
                             WHEN epoch_us(window_start) % 1000 = 0 THEN '.' || lpad(CAST(epoch_us(window_start) % 1000000 // 1000 AS VARCHAR), 3, '0')
                             ELSE '.' || lpad(CAST(epoch_us(window_start) % 1000000 AS VARCHAR), 6, '0') END || 'Z',
                   'txCount', tx_count, 'totalAmount', total_amount, 'reason', reason,
                   'detectedAt', strftime(detected_at, '%Y-%m-%dT%H:%M:%S')
                     || CASE WHEN epoch_us(detected_at) % 1000000 = 0 THEN ''
                             WHEN epoch_us(detected_at) % 1000 = 0 THEN '.' || lpad(CAST(epoch_us(detected_at) % 1000000 // 1000 AS VARCHAR), 3, '0')
                             ELSE '.' || lpad(CAST(epoch_us(detected_at) % 1000000 AS VARCHAR), 6, '0') END || 'Z'
       )::VARCHAR AS value
FROM alert_rows
