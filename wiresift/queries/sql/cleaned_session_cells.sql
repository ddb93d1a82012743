-- builds on: session_cells, session_column_profile
SELECT session_id, column_name, if(session_id IS NULL, NULL, coalesce(cell, fill_value)) AS cell,
       column_name NOT IN ('flow_start', 'flow_end', 'is_attack') AS is_feature
FROM session_cells JOIN session_column_profile USING (column_name)
WHERE NOT dropped
