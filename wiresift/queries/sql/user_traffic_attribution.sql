-- builds on: device_connections
WITH actions AS (
    SELECT *, row_number() OVER (ORDER BY ts_us, line_id) AS place,
           action = 'login_ok' AND src_ip IS NOT NULL AS is_login
    FROM system_log_parse
    WHERE app = 'auth' AND user_name IS NOT NULL
), logins AS (
    SELECT *, (SELECT min(later.ts_us) FROM actions later
               WHERE later.place > login.place AND (
                   later.is_login AND later.src_ip = login.src_ip
                   OR later.action = 'logout' AND later.user_name = login.user_name AND later.host = login.host)
              ) AS until_us
    FROM actions login
    WHERE is_login
)
SELECT origin, connection_id, c.src_ip, c.dst_ip, c.pkt_count, c.byte_count, user_name, line_id AS login_line_id,
       ts_us AS login_us
FROM device_connections c
LEFT JOIN logins ON logins.src_ip = c.src_ip AND ts_us <= start_us AND coalesce(start_us < until_us, true)
