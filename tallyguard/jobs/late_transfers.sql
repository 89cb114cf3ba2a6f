-- Valid transfers that arrived after their window closed, with the clock that closed it.
WITH v AS (
  SELECT seq, from_account_id, epoch_us(event_time) AS us,
         epoch_us(event_time) // 60000000 * 60000000 AS ws
  FROM transfer_events WHERE from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM v
)
SELECT seq, CAST(from_account_id AS VARCHAR) AS account_id, make_timestamp(us) AS event_time,
       make_timestamp(ws) AS window_start, make_timestamp(clock) AS clock_time
FROM c WHERE clock >= ws + 60000000
