-- Count and exact total per source account and one-minute window, no lateness rule.
SELECT CAST(from_account_id AS VARCHAR) AS account_id,
       make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start,
       count(*) AS tx_count,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(34, 6)) AS total_amount
FROM transfer_events
WHERE from_account_id IS NOT NULL
GROUP BY 1, 2
