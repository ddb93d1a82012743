-- builds on: valid_flow_records
WITH classed AS (
    SELECT *, proto AS proto_name,
           CASE WHEN dport IS NULL THEN 'unknown' WHEN dport < 1024 THEN 'well_known'
                WHEN dport < 49152 THEN 'registered' ELSE 'dynamic' END AS port_class
    FROM valid_flow_records
)
SELECT CASE WHEN grouping(proto_name) = 1 THEN 'total' WHEN grouping(port_class) = 1 THEN 'protocol'
            ELSE 'detail' END AS grain,
       proto_name, port_class, count(*) AS connections, coalesce(sum(pkts), 0)::BIGINT AS pkt_count,
       coalesce(sum(bytes), 0)::BIGINT AS byte_count, count(DISTINCT saddr) AS n_sources,
       count(*) FILTER (dport IN (1883, 8883, 5683, 5684)) AS n_iot, avg(dur) AS mean_duration
FROM classed
GROUP BY ROLLUP (proto_name, port_class)
HAVING count(*) > 0
