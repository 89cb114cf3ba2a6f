-- Typed alerts of the alert topic: JSON objects with accountId and reason text, txCount an integer,
-- totalAmount a number (6 decimals, half away from zero), instants as ISO text or epoch seconds; copies once.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", value
  FROM alert_records
), j AS (
  SELECT partition, "offset", "timestamp", value,
         json_type(value, '$.accountId') AS k_acc, json_type(value, '$.windowStart') AS k_ws,
         json_type(value, '$.txCount') AS k_cnt, json_type(value, '$.totalAmount') AS k_tot,
         json_type(value, '$.reason') AS k_rsn, json_type(value, '$.detectedAt') AS k_det
  FROM r
  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
), t AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN k_acc = 'VARCHAR' THEN json_extract_string(value, '$.accountId') END AS account_id,
         CASE WHEN k_ws = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, '$.windowStart') AS TIMESTAMPTZ)
              WHEN k_ws IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN make_timestamp(CAST(floor(TRY_CAST(json_extract_string(value, '$.windowStart') AS DECIMAL(38, 9)) * 1000000) AS BIGINT))::TIMESTAMPTZ
         END AS window_start,
         CASE WHEN k_cnt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.txCount') AS BIGINT) END AS tx_count,
         CASE WHEN k_tot IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(round(TRY_CAST(json_extract_string(value, '$.totalAmount') AS DECIMAL(38, 12)), 6) AS DECIMAL(34, 6)) END AS total_amount,
         CASE WHEN k_rsn = 'VARCHAR' THEN json_extract_string(value, '$.reason') END AS reason,
         CASE WHEN k_det = 'VARCHAR' THEN TRY_CAST(json_extract_string(value, '$.detectedAt') AS TIMESTAMPTZ)
              WHEN k_det IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN make_timestamp(CAST(floor(TRY_CAST(json_extract_string(value, '$.detectedAt') AS DECIMAL(38, 9)) * 1000000) AS BIGINT))::TIMESTAMPTZ
         END AS detected_at
  FROM j
)
SELECT partition, "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", account_id,
       make_timestamp(epoch_us(window_start)) AS window_start, tx_count, total_amount, reason,
       make_timestamp(epoch_us(detected_at)) AS detected_at
FROM t
WHERE account_id IS NOT NULL AND window_start IS NOT NULL AND tx_count IS NOT NULL
  AND total_amount IS NOT NULL AND reason IS NOT NULL AND detected_at IS NOT NULL
