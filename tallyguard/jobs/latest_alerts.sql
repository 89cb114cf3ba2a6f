-- uses: decode_alerts
-- The 200 last-arrived decoded alerts by (timestamp, partition, offset), rank 1 = newest.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS INTEGER) AS rank,
         partition, "offset", account_id, window_start, tx_count, total_amount, reason, detected_at
  FROM decode_alerts
) WHERE rank <= 200
