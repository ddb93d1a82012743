-- builds on: valid_sessions, cleaned_session_cells
WITH scaled AS (
    SELECT session_id, column_name,
           if(is_feature, (cell - min(cell) OVER col) / coalesce(nullif(max(cell) OVER col - min(cell) OVER col, 0), 1),
              cell) AS cell
    FROM cleaned_session_cells
    WINDOW col AS (PARTITION BY column_name)
), by_name AS (
    SELECT session_id, map(list(column_name), list(cell)) AS cells FROM scaled GROUP BY session_id
), wide AS (
    SELECT session_id, src_ip, dst_ip, source_file, port_class_src, port_class_dst, proto_name, label,
           cells[alias(COLUMNS(* EXCLUDE (session_id, src_ip, dst_ip, source_file, port_class_src, port_class_dst,
                                          proto_name, label, cells)))]
    FROM valid_sessions LEFT JOIN by_name USING (session_id)
)
SELECT * REPLACE (is_attack::INTEGER AS is_attack) FROM ((FROM valid_sessions LIMIT 0) UNION ALL BY NAME FROM wide)
