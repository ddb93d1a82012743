-- builds on: session_volume, session_protocol_profile
SELECT session_id, pkt_count / greatest(byte_count, 1) AS pkt_per_byte,
       CASE WHEN byte_rate > -1 THEN ln(1 + byte_rate) END AS byte_per_sec_log,
       ln(1 + pkt_rate) AS pkt_per_sec_log, ln(1 + duration) AS duration_log,
       has_syn * has_ack AS is_bidirectional,
       log2(greatest(has_syn + has_fin + has_rst + has_psh + has_ack, 1)) AS tcp_flag_entropy,
       CASE WHEN src_port IS NULL THEN 'unknown' WHEN src_port < 1024 THEN 'well_known'
            WHEN src_port < 49152 THEN 'registered' ELSE 'dynamic' END AS port_class_src,
       CASE WHEN dst_port IS NULL THEN 'unknown' WHEN dst_port < 1024 THEN 'well_known'
            WHEN dst_port < 49152 THEN 'registered' ELSE 'dynamic' END AS port_class_dst,
       CASE proto WHEN 1 THEN 'ICMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' WHEN 58 THEN 'ICMPv6'
            ELSE coalesce(proto::VARCHAR, 'Unknown') END AS proto_name,
       coalesce(dst_port IN (1883, 8883, 5683, 5684), false)::INTEGER AS is_iot_proto
FROM session_volume JOIN session_protocol_profile USING (session_id)
