-- uses: decode_transfers
-- Decoded transfers with a source account: record time, claimed time, and the 1-minute window of the record time.
SELECT partition, "offset", event_time, occurred_at,
       make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start
FROM decode_transfers WHERE from_account_id IS NOT NULL
