-- builds on: traffic_series
SELECT window_no, byte_count, avg(byte_count) OVER baseline AS baseline_mean,
       stddev_samp(byte_count) OVER baseline AS baseline_sd
FROM traffic_series
WINDOW baseline AS (ORDER BY window_no ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 30 AND byte_count > baseline_mean + 3 * baseline_sd
