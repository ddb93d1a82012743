-- builds on: kept_flow_records
SELECT column_name, count(cell) AS n_values, count(*) - count(cell) AS n_missing, min(cell) AS low, max(cell) AS high,
       coalesce(count(*) >= 2 AND min(cell) = max(cell), false) AS dropped
FROM (SELECT COLUMNS('^flow_|duration|rate|_id|pkt|byte|port|vlan|is_')::DOUBLE FROM kept_flow_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
