-- uses: backlog_replay_alerts, decode_alerts
-- Replayed and published alerts joined by value, counted per account window.
WITH r AS (
  SELECT account_id, window_start, tx_count, total_amount, reason, count(*) AS n FROM backlog_replay_alerts GROUP BY ALL
), p AS (
  SELECT DISTINCT account_id, window_start, tx_count, total_amount, reason, 1 AS one FROM decode_alerts
)
SELECT account_id, window_start, CAST(coalesce(sum(n) FILTER (one = 1), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(n) FILTER (one IS NULL), 0) AS BIGINT) AS missing, count(*) FILTER (n IS NULL) AS unexpected
FROM r FULL JOIN p USING (account_id, window_start, tx_count, total_amount, reason)
GROUP BY account_id, window_start
