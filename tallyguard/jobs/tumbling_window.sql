-- One-minute epoch-aligned half-open windows of every transfer.
SELECT seq, make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS window_start,
       make_timestamp(epoch_us(event_time) // 60000000 * 60000000 + 60000000) AS window_end
FROM transfer_events
