-- uses: parse_rule_settings, rule_sweep_alerts, detect_alerts
-- Alerting windows of each rule set against those of the default rules: do they share time?
WITH rs AS (
  SELECT rule_id, window_ms FROM parse_rule_settings WHERE valid
), o AS (
  SELECT DISTINCT rule_id, account_id, epoch_us(window_start) AS a, epoch_us(window_start) + window_ms * 1000 AS b
  FROM rule_sweep_alerts JOIN rs USING (rule_id)
), d AS (
  SELECT DISTINCT account_id, epoch_us(window_start) AS a, epoch_us(window_start) + 60000000 AS b FROM detect_alerts
), m AS (
  SELECT o.rule_id, o.account_id, o.a AS ours, d.a AS theirs
  FROM o JOIN d ON o.account_id = d.account_id AND o.a < d.b AND d.a < o.b
), n AS (SELECT rule_id, count(*) AS n FROM o GROUP BY ALL),
c AS (SELECT rule_id, count(DISTINCT (account_id, ours)) AS confirmed, count(DISTINCT (account_id, theirs)) AS found FROM m GROUP BY ALL)
SELECT rule_id, coalesce(n, 0) AS alerting_windows, coalesce(confirmed, 0) AS confirmed_windows,
       CASE WHEN n > 0 THEN coalesce(confirmed, 0) / n END AS precision,
       (SELECT count(*) FROM d) - coalesce(found, 0) AS missed_default_windows
FROM rs LEFT JOIN n USING (rule_id) LEFT JOIN c USING (rule_id)
