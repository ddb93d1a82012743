-- builds on: keyed_packets
SELECT ip_src, ip_proto, dst_port, window_no, count(DISTINCT ip_dst) AS n_hosts, count(*) AS pkt_count
FROM keyed_packets
WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
GROUP BY ALL
HAVING n_hosts >= 20
