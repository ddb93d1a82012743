-- builds on: new_flow_cells, flow_column_profile
WITH fitted AS (
    SELECT column_name, low, high
    FROM flow_column_profile
    WHERE NOT dropped AND column_name NOT IN ('flow_start', 'flow_end')
), scaled AS (
    SELECT * EXCLUDE (low, high)
             REPLACE (CASE WHEN low IS NULL THEN cell WHEN low = high THEN 0
                           ELSE (cell - low) / (high - low) END AS cell)
    FROM new_flow_cells LEFT JOIN fitted USING (column_name)
)
SELECT session_id, flow_start, flow_end, duration, proto_name, src_ip, dst_ip, src_port, dst_port,
       pkt_count, byte_count, tcp_state, spkts, dpkts, rate, export_version, vlan
FROM scaled
PIVOT (max(cell) FOR column_name IN ('flow_start', 'flow_end', 'duration', 'src_port', 'dst_port', 'pkt_count',
                                     'byte_count', 'spkts', 'dpkts', 'rate', 'export_version', 'vlan'))
