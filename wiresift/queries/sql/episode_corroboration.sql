-- builds on: attack_episodes, device_connections
WITH attacks AS MATERIALIZED (
    SELECT *, row_number() OVER () AS attack_no,
           first_window * 60000000 - 120000000 AS from_us, (last_window + 1) * 60000000 + 120000000 AS until_us
    FROM attack_episodes
    WHERE threat != 'spike'
), traffic AS (
    SELECT attack_no, origin, byte_count
    FROM attacks a JOIN device_connections c ON start_us < until_us AND end_us >= from_us
    WHERE coalesce(a.src_ip IN (c.src_ip, c.dst_ip), true) AND coalesce(a.dst_ip IN (c.src_ip, c.dst_ip), true)
), failures AS (
    SELECT attack_no, count(*) AS n_failed
    FROM attacks a JOIN system_log_parse e ON ts_us >= from_us AND ts_us < until_us
    WHERE app = 'auth' AND user_name IS NOT NULL AND action = 'login_failed' AND e.src_ip IN (a.src_ip, a.dst_ip)
    GROUP BY attack_no
)
SELECT threat, src_ip, dst_ip, first_window, last_window,
       count(*) FILTER (origin = 'netflow') AS n_netflow,
       coalesce(sum(byte_count) FILTER (origin = 'netflow'), 0)::BIGINT AS netflow_bytes,
       count(*) FILTER (origin = 'syslog') AS n_syslog,
       coalesce(sum(byte_count) FILTER (origin = 'syslog'), 0)::BIGINT AS syslog_bytes,
       coalesce(n_failed, 0) AS n_failed_logins
FROM attacks LEFT JOIN traffic USING (attack_no) LEFT JOIN failures USING (attack_no)
GROUP BY ALL
