-- builds on: kept_flow_records
-- The patterns pick the double, bigint and int columns, and then all three.
WITH filled AS (
    SELECT proto_name, src_ip, dst_ip, tcp_state, label, sub_label, sensor, source_file,
           coalesce(COLUMNS('^flow_|duration|rate'), median(COLUMNS('^flow_|duration|rate')) OVER ()),
           coalesce(COLUMNS('_id|pkt|byte'), trunc(median(COLUMNS('_id|pkt|byte')) OVER ())::BIGINT),
           coalesce(COLUMNS('port|vlan|is_'), trunc(median(COLUMNS('port|vlan|is_')) OVER ())::INTEGER)
    FROM kept_flow_records
), varying AS (
    SELECT proto_name, src_ip, dst_ip, tcp_state, label, sub_label, sensor, source_file,
           CASE WHEN count(*) OVER () < 2
                  OR min(COLUMNS('^flow_|duration|rate|_id|pkt|byte|port|vlan|is_')) OVER ()
                   < max(COLUMNS('^flow_|duration|rate|_id|pkt|byte|port|vlan|is_')) OVER ()
                THEN COLUMNS('^flow_|duration|rate|_id|pkt|byte|port|vlan|is_') END
    FROM filled
)
SELECT session_id, flow_start, flow_end, duration, proto_name, src_ip, dst_ip, src_port, dst_port, pkt_count,
       byte_count, tcp_state, label, sub_label, spkts, dpkts, sbytes, dbytes, rate, sensor, export_version, vlan,
       is_attack, source_file
FROM varying
