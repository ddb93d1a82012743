WITH verdicts AS (
    SELECT unnest(['scan', 'flood', 'exfil']) AS indicator,
           unnest([pkts <= 3 AND dur < 1, pkts / greatest(dur, 1e-9) > 1000, bytes > 1000000 AND dur < 60]) AS fired,
           unnest([lower(category) = 'reconnaissance', lower(category) IN ('dos', 'ddos'), lower(category) = 'theft'])
               AS is_target
    FROM flow_records
    WHERE category IS NOT NULL AND pkts IS NOT NULL AND bytes IS NOT NULL AND isfinite(dur) AND dur >= 0
)
SELECT indicator, count(*) FILTER (fired AND is_target) AS tp, count(*) FILTER (fired AND NOT is_target) AS fp,
       count(*) FILTER (NOT fired AND is_target) AS fn, count(*) FILTER (NOT fired AND NOT is_target) AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM (SELECT unnest(['scan', 'flood', 'exfil']) AS indicator) LEFT JOIN verdicts USING (indicator)
GROUP BY indicator
