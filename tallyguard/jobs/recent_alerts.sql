-- uses: decode_alerts
-- Newest 200 alerts first, then account '1900000001' (exact text), first 50.
WITH latest AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS pos, *
    FROM decode_alerts
  ) WHERE pos <= 200
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS rank,
         partition, "offset", account_id, window_start, tx_count, total_amount, reason, detected_at
  FROM latest WHERE account_id = '1900000001'
) WHERE rank <= 50
