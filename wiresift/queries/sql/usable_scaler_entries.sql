SELECT scaler_name, column_name, min_value AS origin, max_value - min_value AS unit, min_value AS low, max_value AS high
FROM saved_scalers
WHERE NOT all_na AND scale_method = 'min-max' AND isfinite(min_value) AND isfinite(max_value)
UNION ALL
SELECT scaler_name, column_name, mean_value, sd_value, mean_value - 3 * sd_value, mean_value + 3 * sd_value
FROM saved_scalers
WHERE NOT all_na AND scale_method = 'z-score' AND isfinite(mean_value) AND isfinite(sd_value)
