-- builds on: sessionized_packets, session_directions, host_window_stats, source_timing
WITH joined AS (
    SELECT p.source_file, p.frame_no, p.ip_src, p.ip_dst, ts_us / 1e6 AS ts, src_port, dst_port, ip_proto, frame_len,
           ip_ttl, flags AS tcp_flags, tcp_window_size_value,
           CASE WHEN isfinite(tcp_analysis_ack_rtt) THEN tcp_analysis_ack_rtt END AS tcp_analysis_ack_rtt,
           icmp_type, mqtt_msgtype, bytes_fwd, bytes_bwd, packets_fwd, packets_bwd, bytes_ratio, packets_ratio,
           p.window_no, conn_count, unique_dst, unique_ports, mean_pkt_size, iat, iat_cv
    FROM sessionized_packets p
    JOIN session_directions USING (session_id)
    JOIN source_timing USING (packet_no)
    JOIN host_window_stats w ON w.ip_src IS NOT DISTINCT FROM p.ip_src AND w.window_no IS NOT DISTINCT FROM p.window_no
)
SELECT source_file, frame_no, ip_src, ip_dst,
       coalesce(COLUMNS(* EXCLUDE (source_file, frame_no, ip_src, ip_dst)), 0)::DOUBLE
FROM joined
