-- builds on: keyed_packets
SELECT ip_src, window_no, count(*) AS conn_count,
       count(DISTINCT [ip_dst]) AS unique_dst, count(DISTINCT [tcp_dstport]) AS unique_ports,
       CASE WHEN bool_and(frame_len IS NOT NULL) THEN avg(frame_len) END AS mean_pkt_size
FROM keyed_packets
GROUP BY ip_src, window_no
