-- uses: decode_transfers
-- Valid topic records per partition and hour, and those behind their partition's clock.
WITH v AS (
  SELECT partition, "offset", epoch_us(event_time) AS us, epoch_us(event_time) // 60000000 * 60000000 + 60000000 AS ends
  FROM decode_transfers WHERE from_account_id IS NOT NULL
), c AS (
  SELECT *, max(us) OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM v
)
SELECT partition, make_timestamp(us // 3600000000 * 3600000000) AS hour, count(*) AS transfers,
       count(*) FILTER (clock >= ends) AS late_transfers, count(*) FILTER (clock >= ends) / count(*) AS late_rate,
       max(clock - ends) FILTER (clock >= ends) AS max_overrun_us
FROM c GROUP BY 1, 2
