-- uses: decode_alerts
-- Each logged request answered from the 200 last-arrived alerts at its time, then its account filter and limit.
WITH a AS (
  SELECT row_number() OVER (ORDER BY "timestamp", partition, "offset") AS idx, * FROM decode_alerts
), q AS (
  SELECT request_id, account_id AS want, greatest(1, least(coalesce(lim, 50), 200)) AS l,
         (SELECT count(*) FROM a WHERE a."timestamp" <= make_timestamp(epoch_us(requested_at))) AS n
  FROM alert_lookups
), hits AS (
  SELECT q.request_id, q.l, a.*,
         row_number() OVER (PARTITION BY q.request_id ORDER BY a.idx DESC) AS r
  FROM q JOIN a ON a.idx > q.n - 200 AND a.idx <= q.n
  WHERE q.want IS NULL OR (q.want <> '' AND a.account_id = q.want)
)
SELECT request_id, CAST(r AS INTEGER) AS rank, partition, "offset", account_id, window_start, tx_count,
       total_amount, reason
FROM hits WHERE r <= l
