-- Transfers with a source account, all columns unchanged.
SELECT seq, transaction_id, from_account_id, to_account_id, amount, commission, status,
       make_timestamp(epoch_us(occurred_at)) AS occurred_at,
       make_timestamp(epoch_us(event_time)) AS event_time
FROM transfer_events
WHERE from_account_id IS NOT NULL
