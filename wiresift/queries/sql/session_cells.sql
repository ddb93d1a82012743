-- builds on: valid_sessions
-- One row per valid session and numeric column, and one more per column without a session, so that none is left out.
SELECT *, column_name SIMILAR TO '.*_port|proto|.*_count|tcp_flags_agg|has_.*|icmp_.*|is_.*|.*_indicator' AS whole
FROM (
    SELECT session_id,
           COLUMNS(* EXCLUDE (session_id, src_ip, dst_ip, source_file, port_class_src, port_class_dst, proto_name,
                              label))::DOUBLE
    FROM (FROM valid_sessions UNION ALL BY NAME SELECT NULL AS session_id)
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (session_id))))
