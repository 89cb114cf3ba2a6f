-- uses: decode_transfers
-- The landed transfer table: every decoded good record once, with the UTC date of its event time.
SELECT partition, "offset", event_time, CAST(event_time AS DATE) AS event_date, transaction_id, from_account_id,
       to_account_id, amount, commission, status, occurred_at
FROM decode_transfers
