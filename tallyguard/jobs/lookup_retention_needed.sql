-- uses: alert_lookup_replay, decode_alerts
-- How far back the oldest alert that each request wanted lies among the alerts it saw.
WITH t AS (
  SELECT a.account_id, r.us, row_number() OVER (ORDER BY r.us, a.partition, a."offset") AS n
  FROM decode_alerts a
  JOIN (SELECT DISTINCT partition, "offset", epoch_us("timestamp") AS us FROM alert_records) r USING (partition, "offset")
), q AS (
  SELECT request_id, account_id, epoch_us(requested_at) AS us, greatest(1, least(coalesce(lim, 50), 200)) AS lim FROM alert_lookups
), m AS (
  SELECT q.request_id, q.lim, q.us, t.n, row_number() OVER (PARTITION BY q.request_id ORDER BY t.n DESC) AS k
  FROM q JOIN t ON t.us <= q.us AND (q.account_id IS NULL OR q.account_id = t.account_id)
), s AS (
  SELECT request_id, count(*) AS wanted, min(n) AS oldest, any_value(us) AS us FROM m WHERE k <= lim GROUP BY request_id
), seen AS (SELECT s.request_id, count(*) AS n FROM s JOIN t ON t.us <= s.us GROUP BY ALL),
got AS (SELECT request_id, count(*) AS returned FROM alert_lookup_replay GROUP BY ALL)
SELECT q.request_id, coalesce(wanted, 0) AS wanted, coalesce(returned, 0) AS returned, coalesce(n - oldest + 1, 0) AS retention_needed
FROM q LEFT JOIN s USING (request_id) LEFT JOIN seen USING (request_id) LEFT JOIN got USING (request_id)
