-- builds on: keyed_packets
SELECT ip_dst, window_no, count(DISTINCT ip_src) AS n_sources, count(*) AS pkt_count,
       coalesce(sum(frame_len), 0)::BIGINT AS byte_count
FROM keyed_packets
WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
GROUP BY ALL
HAVING n_sources >= 10 AND pkt_count >= 100
