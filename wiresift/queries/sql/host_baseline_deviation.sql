-- builds on: host_window_stats
WITH history AS (
    SELECT ip_src, window_no, conn_count, count(*) OVER earlier AS n_history,
           avg(conn_count) OVER earlier AS baseline_mean, stddev_samp(conn_count) OVER earlier AS baseline_sd,
           sum(conn_count) OVER earlier AS s, sum(conn_count * conn_count) OVER earlier AS q
    FROM host_window_stats
    WHERE ip_src IS NOT NULL AND window_no IS NOT NULL
    WINDOW earlier AS (PARTITION BY ip_src ORDER BY window_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (s, q)
FROM history
WHERE n_history >= 10 AND n_history * conn_count > s
  AND (n_history * conn_count - s) * (n_history * conn_count - s) * (n_history - 1)
      > 9 * n_history * (n_history * q - s * s)
