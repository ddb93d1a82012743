-- One row per new flow and numeric column other than its id.
SELECT * REPLACE (CASE WHEN isfinite(cell) THEN cell END AS cell)
FROM (
    SELECT row_number() OVER () AS row_no, session_id, proto_name, src_ip, dst_ip, tcp_state,
           COLUMNS(* EXCLUDE (session_id, proto_name, src_ip, dst_ip, tcp_state))::DOUBLE
    FROM new_flows
)
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, session_id, proto_name, src_ip, dst_ip, tcp_state)))
)
