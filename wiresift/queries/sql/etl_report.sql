-- builds on: clean_flow_records, flow_column_profile
WITH labels AS (
    SELECT coalesce(label, 'NA') AS printed, count(*) AS n FROM clean_flow_records GROUP BY label
), dropped AS (
    SELECT column_name FROM flow_column_profile WHERE dropped
)
SELECT count(*) AS n_records, (24 - (SELECT count(*) FROM dropped))::INTEGER AS n_features,
       'z-score' AS normalize_method,
       CASE WHEN 'is_attack' NOT IN (FROM dropped) THEN count(*) FILTER (is_attack = 1) END AS n_attack,
       CASE WHEN 'is_attack' NOT IN (FROM dropped) THEN count(*) FILTER (is_attack = 0) END AS n_normal,
       round_even(10000 * sum(is_attack) / count(is_attack), 0) / 100 AS pct_attack,
       (SELECT string_agg(printed || ':' || n, '; ' ORDER BY n DESC, printed) FROM labels) AS label_distribution
FROM clean_flow_records
