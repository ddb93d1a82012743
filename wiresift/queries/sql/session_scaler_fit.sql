-- builds on: cleaned_session_cells
SELECT 'min-max' AS scale_method, column_name, min(cell) AS min_value, max(cell) AS max_value,
       NULL::DOUBLE AS mean_value, NULL::DOUBLE AS sd_value, count(cell) = 0 AS all_na
FROM cleaned_session_cells
WHERE is_feature
GROUP BY column_name
UNION ALL
SELECT 'z-score', column_name, NULL, NULL, avg(cell), if(count(cell) = 1, 0, stddev_samp(cell)), count(cell) = 0
FROM cleaned_session_cells
WHERE is_feature
GROUP BY column_name
