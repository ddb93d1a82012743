-- builds on: new_flow_cells, usable_scaler_entries
WITH counts AS (
    SELECT scaler_name, column_name, count(cell) AS n_values, count(*) - count(cell) AS n_missing,
           count(*) FILTER (cell < low) AS n_below, count(*) FILTER (cell > high) AS n_above
    FROM usable_scaler_entries JOIN new_flow_cells USING (column_name)
    GROUP BY ALL
)
SELECT scaler_name, column_name, n_values IS NOT NULL AS applied, n_values, n_missing, n_below, n_above
FROM saved_scalers LEFT JOIN counts USING (scaler_name, column_name)
