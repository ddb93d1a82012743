-- builds on: session_totals
SELECT session_id, src_ip, dst_ip, src_port, dst_port, proto, source_file,
       start_us / 1e6 AS flow_start, end_us / 1e6 AS flow_end, duration,
       pkt_count, byte_count, mean_pkt_len, min_pkt_len, max_pkt_len, std_pkt_len,
       CASE WHEN duration IS NOT NULL THEN pkt_count / greatest(duration, 1e-9) END AS pkt_rate,
       CASE WHEN duration IS NOT NULL THEN byte_count / greatest(duration, 1e-9) END AS byte_rate
FROM session_totals
