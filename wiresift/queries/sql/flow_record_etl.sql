-- builds on: clean_flow_records
WITH scaled AS (
    SELECT session_id, flow_start, flow_end, proto_name, src_ip, dst_ip, tcp_state, label, sub_label, sensor,
           is_attack, source_file,
           (COLUMNS('duration|rate|pkt|byte|port|vlan') - avg(COLUMNS('duration|rate|pkt|byte|port|vlan')) OVER ())
               / coalesce(stddev_samp(COLUMNS('duration|rate|pkt|byte|port|vlan')) OVER (), 1)
    FROM clean_flow_records
)
SELECT session_id, flow_start, flow_end, duration, proto_name, src_ip, dst_ip, src_port, dst_port, pkt_count,
       byte_count, tcp_state, label, sub_label, spkts, dpkts, sbytes, dbytes, rate, sensor, export_version, vlan,
       is_attack, source_file
FROM scaled
