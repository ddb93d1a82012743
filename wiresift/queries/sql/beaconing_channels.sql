-- builds on: keyed_packets
WITH times AS (
    SELECT DISTINCT ip_src, ip_dst, ip_proto, dst_port, ts_us
    FROM keyed_packets
    WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
), contacts AS (
    SELECT * FROM times
    WINDOW channel AS (PARTITION BY ip_src, ip_dst, ip_proto, dst_port ORDER BY ts_us)
    QUALIFY coalesce(ts_us - lag(ts_us) OVER channel > 1000000, true)
), gaps AS (
    SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY ip_src, ip_dst, ip_proto, dst_port ORDER BY ts_us) AS gap_us
    FROM contacts
), centred AS (
    SELECT *, median(gap_us) OVER (PARTITION BY ip_src, ip_dst, ip_proto, dst_port) AS median_us FROM gaps
)
SELECT ip_src, ip_dst, ip_proto, dst_port, count(*) AS n_contacts, min(ts_us) AS first_us, max(ts_us) AS last_us,
       median_us / 1e6 AS median_gap, median(abs(gap_us - median_us)) / median_us AS jitter,
       (4 * median(abs(gap_us - median_us)) <= median_us)::INTEGER AS is_beacon
FROM centred
GROUP BY ip_src, ip_dst, ip_proto, dst_port, median_us
HAVING n_contacts >= 10
