-- builds on: session_volume, valid_flow_records
SELECT 'capture' AS origin, session_id AS connection_id, src_ip, dst_ip, flow_start, duration, pkt_count, byte_count
FROM session_volume
WHERE flow_start IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
UNION ALL
SELECT 'exporter', pkseqid::VARCHAR, saddr, daddr, stime, dur, pkts, bytes FROM valid_flow_records
