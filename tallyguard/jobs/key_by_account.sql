-- Valid transfers keyed by the source account as decimal text.
SELECT seq, CAST(from_account_id AS VARCHAR) AS account_id,
       make_timestamp(epoch_us(event_time)) AS event_time, amount
FROM transfer_events
WHERE from_account_id IS NOT NULL
