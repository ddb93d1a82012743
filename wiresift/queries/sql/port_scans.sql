-- builds on: keyed_packets
SELECT ip_src, ip_dst, window_no, count(DISTINCT dst_port) AS n_ports, min(dst_port) AS min_port,
       max(dst_port) AS max_port, count(*) AS pkt_count
FROM keyed_packets
WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL AND dst_port IS NOT NULL
GROUP BY ALL
HAVING n_ports >= 20
