-- builds on: session_cells
SELECT column_name, count(cell) AS n_values, count(session_id) - count(cell) AS n_missing,
       if(whole, trunc(median(cell)), median(cell)) AS fill_value,
       coalesce(count(session_id) >= 2 AND min(cell) = max(cell), false) AS dropped
FROM session_cells
GROUP BY column_name, whole
