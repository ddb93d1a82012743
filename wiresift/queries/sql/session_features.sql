-- builds on: session_volume, session_protocol_profile, session_inter_arrival, session_derived_features
-- builds on: session_labels_and_indicators
SELECT session_id, src_ip, dst_ip, src_port, dst_port, proto, flow_start, flow_end, duration, pkt_count, byte_count,
       mean_pkt_len, min_pkt_len, max_pkt_len, std_pkt_len, pkt_rate, byte_rate, mean_ttl, min_ttl, mean_win_size,
       mean_ack_rtt, tcp_flags_agg, has_syn, has_fin, has_rst, has_psh, has_ack, icmp_type_mode, mean_iat, std_iat,
       min_iat, max_iat, has_dns, has_http, has_mqtt, source_file, pkt_per_byte, byte_per_sec_log, pkt_per_sec_log,
       duration_log, is_bidirectional, tcp_flag_entropy, iat_cv, port_class_src, port_class_dst, proto_name,
       is_iot_proto, scan_indicator, flood_indicator, exfil_indicator, label, is_attack
FROM session_volume
JOIN session_protocol_profile USING (session_id)
JOIN session_inter_arrival USING (session_id)
JOIN session_derived_features USING (session_id)
JOIN session_labels_and_indicators USING (session_id)
