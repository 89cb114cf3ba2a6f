-- Typed transfers of every good transfer record (copies once): JSON objects whose known fields have their
-- types (integers or integer text, numbers or numeric text to 6 decimals, text, ISO text or epoch seconds);
-- SQL null, JSON null and {} give rows of nulls.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", key, value FROM transfer_records
), j AS (
  SELECT *, value IS NULL OR regexp_matches(value, '^\s*null\s*$') AS is_null,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM r
), f AS (
  SELECT *,
         CASE WHEN is_obj THEN json_type(value, '$.transactionId') END AS k_transaction_id, CASE WHEN is_obj THEN json_extract_string(value, '$.transactionId') END AS t_transaction_id,
         CASE WHEN is_obj THEN json_type(value, '$.fromAccountId') END AS k_from_account_id, CASE WHEN is_obj THEN json_extract_string(value, '$.fromAccountId') END AS t_from_account_id,
         CASE WHEN is_obj THEN json_type(value, '$.toAccountId') END AS k_to_account_id, CASE WHEN is_obj THEN json_extract_string(value, '$.toAccountId') END AS t_to_account_id,
         CASE WHEN is_obj THEN json_type(value, '$.amount') END AS k_amount, CASE WHEN is_obj THEN json_extract_string(value, '$.amount') END AS t_amount,
         CASE WHEN is_obj THEN json_type(value, '$.commission') END AS k_commission, CASE WHEN is_obj THEN json_extract_string(value, '$.commission') END AS t_commission,
         CASE WHEN is_obj THEN json_type(value, '$.status') END AS k_status, CASE WHEN is_obj THEN json_extract_string(value, '$.status') END AS t_status,
         CASE WHEN is_obj THEN json_type(value, '$.occurredAt') END AS k_occurred_at, CASE WHEN is_obj THEN json_extract_string(value, '$.occurredAt') END AS t_occurred_at
  FROM j
), typed AS (
  SELECT *,
         CASE WHEN is_obj THEN CASE WHEN k_transaction_id IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_matches(t_transaction_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_transaction_id AS BIGINT) END END AS transaction_id,
         CASE WHEN is_obj THEN CASE WHEN k_from_account_id IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_matches(t_from_account_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_from_account_id AS BIGINT) END END AS from_account_id,
         CASE WHEN is_obj THEN CASE WHEN k_to_account_id IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_matches(t_to_account_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_to_account_id AS BIGINT) END END AS to_account_id,
         CASE WHEN is_obj THEN CASE WHEN k_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND regexp_matches(t_amount, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(t_amount AS DECIMAL(38, 18)), 6) AS DECIMAL(24, 6)) END END AS amount,
         CASE WHEN is_obj THEN CASE WHEN k_commission IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND regexp_matches(t_commission, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(t_commission AS DECIMAL(38, 18)), 6) AS DECIMAL(24, 6)) END END AS commission,
         CASE WHEN is_obj THEN CASE WHEN k_status = 'VARCHAR' THEN t_status END END AS status,
         CASE WHEN is_obj THEN CASE WHEN k_occurred_at = 'VARCHAR' THEN TRY_CAST(t_occurred_at AS TIMESTAMPTZ) WHEN k_occurred_at IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN make_timestamp(CAST(floor(TRY_CAST(t_occurred_at AS DECIMAL(38, 9)) * 1000000) AS BIGINT))::TIMESTAMPTZ END END AS occurred_at
  FROM f
)
SELECT partition, "offset", make_timestamp(epoch_us("timestamp")) AS event_time, transaction_id, from_account_id,
       to_account_id, amount, commission, status, make_timestamp(epoch_us(occurred_at)) AS occurred_at
FROM typed
WHERE is_null OR (is_obj
      AND (k_transaction_id IS NULL OR k_transaction_id = 'NULL' OR transaction_id IS NOT NULL)
      AND (k_from_account_id IS NULL OR k_from_account_id = 'NULL' OR from_account_id IS NOT NULL)
      AND (k_to_account_id IS NULL OR k_to_account_id = 'NULL' OR to_account_id IS NOT NULL)
      AND (k_amount IS NULL OR k_amount = 'NULL' OR amount IS NOT NULL)
      AND (k_commission IS NULL OR k_commission = 'NULL' OR commission IS NOT NULL)
      AND (k_status IS NULL OR k_status = 'NULL' OR status IS NOT NULL)
      AND (k_occurred_at IS NULL OR k_occurred_at = 'NULL' OR occurred_at IS NOT NULL))
