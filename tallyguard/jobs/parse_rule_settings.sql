-- Rule settings: window as trimmed, case-insensitive ISO-8601 duration or integer with unit, in milliseconds;
-- valid when a positive whole number of milliseconds and a positive velocity threshold; amount defaults to 1000.
WITH s AS (
  SELECT rule_id, velocity_threshold, amount_threshold,
         upper(regexp_replace("window", '^\s+|\s+$', '', 'g')) AS iso,
         lower(regexp_replace("window", '^\s+|\s+$', '', 'g')) AS short
  FROM detection_rules
), p AS (
  SELECT *,
         '^([+-]?)P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.([0-9]{1,9}))?S)?)?$' AS re_iso,
         '^([+-]?[0-9]+)(ns|us|ms|s|m|h|d)$' AS re_short
  FROM s
), n AS (
  SELECT rule_id, velocity_threshold, amount_threshold,
         CASE
           WHEN regexp_full_match(iso, re_iso) AND NOT ends_with(iso, 'T')
                AND (regexp_extract(iso, re_iso, 2) <> '' OR regexp_extract(iso, re_iso, 3) <> ''
                     OR regexp_extract(iso, re_iso, 4) <> '' OR regexp_extract(iso, re_iso, 5) <> '')
           THEN (CASE WHEN regexp_extract(iso, re_iso, 1) = '-' THEN -1 ELSE 1 END)
                * ((((coalesce(TRY_CAST(nullif(regexp_extract(iso, re_iso, 2), '') AS HUGEINT), 0) * 24
                      + coalesce(TRY_CAST(nullif(regexp_extract(iso, re_iso, 3), '') AS HUGEINT), 0)) * 60
                     + coalesce(TRY_CAST(nullif(regexp_extract(iso, re_iso, 4), '') AS HUGEINT), 0)) * 60
                    + coalesce(TRY_CAST(nullif(regexp_extract(iso, re_iso, 5), '') AS HUGEINT), 0)) * 1000000000
                   + coalesce(TRY_CAST(nullif(rpad(regexp_extract(iso, re_iso, 6), 9, '0'), '000000000') AS HUGEINT), 0))
           WHEN regexp_full_match(short, re_short)
           THEN TRY_CAST(regexp_extract(short, re_short, 1) AS HUGEINT)
                * CASE regexp_extract(short, re_short, 2)
                    WHEN 'ns' THEN 1 WHEN 'us' THEN 1000 WHEN 'ms' THEN 1000000 WHEN 's' THEN 1000000000
                    WHEN 'm' THEN 60000000000 WHEN 'h' THEN 3600000000000 WHEN 'd' THEN 86400000000000 END
         END AS nanos
  FROM p
), m AS (
  SELECT *, CASE WHEN nanos % 1000000 = 0 THEN TRY_CAST(nanos // 1000000 AS BIGINT) END AS window_ms FROM n
)
SELECT rule_id, window_ms, velocity_threshold,
       CAST(coalesce(amount_threshold, 1000) AS DECIMAL(24, 6)) AS amount_threshold,
       coalesce(window_ms > 0, false) AND coalesce(velocity_threshold > 0, false) AS valid
FROM m
