-- builds on: threat_alerts
WITH breaks AS (
    SELECT *, window_no - 1 IS DISTINCT FROM lag(window_no) OVER subject AS begins
    FROM threat_alerts
    WINDOW subject AS (PARTITION BY threat, src_ip, dst_ip ORDER BY window_no)
), episodes AS (
    SELECT *, max(window_no) FILTER (begins) OVER subject AS first_window
    FROM breaks
    WINDOW subject AS (PARTITION BY threat, src_ip, dst_ip ORDER BY window_no)
)
SELECT threat, src_ip, dst_ip, first_window, max(window_no) AS last_window, count(*) AS n_minutes,
       max(measure) AS peak_measure, first(window_no ORDER BY measure DESC, window_no) AS peak_window
FROM episodes
GROUP BY ALL
