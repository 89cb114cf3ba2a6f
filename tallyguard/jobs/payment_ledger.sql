-- uses: decode_transfers
-- The latest record of each payment, and how many it has.
SELECT transaction_id, partition, "offset", event_time, from_account_id, to_account_id, amount, commission, status, occurred_at,
       count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM decode_transfers WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time DESC, partition DESC, "offset" DESC) = 1
