-- builds on: valid_flow_records
WITH counted AS (
    SELECT *, floor(stime / 60) AS minute_no, count(*) OVER (PARTITION BY saddr) AS of_source,
           count(*) OVER (PARTITION BY saddr, daddr, dport, floor(stime / 60)) AS in_minute
    FROM valid_flow_records
)
SELECT saddr AS src_ip, daddr AS dst_ip, dport AS dst_port, count(*) AS hits, count(*) / max(of_source) AS share,
       count(DISTINCT minute_no) AS active_minutes, max(in_minute) AS peak_per_minute
FROM counted
GROUP BY saddr, daddr, dport
