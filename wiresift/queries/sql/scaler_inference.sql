-- builds on: new_flow_cells, usable_scaler_entries
WITH scaled AS (
    SELECT * EXCLUDE (origin, unit, low, high)
             REPLACE (CASE WHEN unit IS NULL THEN cell WHEN unit = 0 THEN 0 ELSE (cell - origin) / unit END AS cell)
    FROM (SELECT *, unnest((SELECT list(DISTINCT scaler_name) FROM saved_scalers)) AS scaler_name FROM new_flow_cells)
    LEFT JOIN usable_scaler_entries USING (scaler_name, column_name)
)
SELECT scaler_name, session_id, flow_start, flow_end, duration, proto_name, src_ip, dst_ip, src_port, dst_port,
       pkt_count, byte_count, tcp_state, spkts, dpkts, rate, export_version, vlan
FROM scaled
PIVOT (max(cell) FOR column_name IN ('flow_start', 'flow_end', 'duration', 'src_port', 'dst_port', 'pkt_count',
                                     'byte_count', 'spkts', 'dpkts', 'rate', 'export_version', 'vlan'))
