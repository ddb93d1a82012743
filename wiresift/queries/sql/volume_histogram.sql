WITH extent AS (
    SELECT bytes, min(bytes) OVER () AS low, max(bytes) OVER () AS high FROM flow_records WHERE bytes IS NOT NULL
), binned AS (
    SELECT low - if(low = high, 512, 0) AS origin, if(low = high, 1024, high - low) AS width,
           least((bytes - origin)::HUGEINT * 30 // width + 1, 30)::INTEGER AS bin_no
    FROM extent
), bins AS (
    SELECT origin, width, unnest(range(1, 31))::INTEGER AS bin_no FROM (SELECT DISTINCT origin, width FROM binned)
)
SELECT bin_no, (bins.origin + bins.width * (bin_no - 1) / 30) / 1024 AS lower_kb,
       (bins.origin + bins.width * bin_no / 30) / 1024 AS upper_kb, count(binned.origin) AS n_connections
FROM bins LEFT JOIN binned USING (bin_no)
GROUP BY ALL
