WITH parts AS (
    SELECT DISTINCT line_id, unnest(regexp_extract(
        rtrim(line, chr(13) || chr(10)),
        '(?s)^<(\d{1,3})>1 (\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d)) ([^ ]+) ([^ ]+) [^ ]+ [^ ]+ - (.*)$',
        ['priority', 'local_time', 'sign', 'hours', 'minutes', 'host', 'app', 'message']))
    FROM system_logs
), timed AS (
    SELECT *, coalesce(60 * TRY_CAST(hours AS BIGINT) + TRY_CAST(minutes AS BIGINT), 0) AS zone_minutes,
           epoch_us(TRY_CAST(local_time AS TIMESTAMP)) - if(sign = '-', -1, 1) * zone_minutes * 60000000 AS ts_us,
           [replace(item, '"', '') FOR item IN regexp_extract_all(message, '(?:[^ "]|"[^"]*"?)+')] AS items
    FROM parts
), valued AS (
    SELECT *, [nullif([item[length(key) + 2:] FOR item IN items IF starts_with(item, key || '=')][1], '')
               FOR key IN ['action', 'user', 'src', 'dst', 'proto', 'sport', 'dport', 'duration_ms', 'pkts', 'bytes']
              ] AS texts,
           [if(regexp_full_match(text, '[0-9]{1,12}'), TRY_CAST(text AS BIGINT), NULL) FOR text IN texts] AS numbers
    FROM timed
    WHERE TRY_CAST(priority AS INTEGER) <= 191 AND zone_minutes <= 18 * 60 AND ts_us IS NOT NULL
)
SELECT line_id, ts_us, host, app, texts[1] AS action, texts[2] AS user_name, texts[3] AS src_ip, texts[4] AS dst_ip,
       lower(texts[5]) AS proto, numbers[6] AS src_port, numbers[7] AS dst_port, numbers[8] AS duration_ms,
       numbers[9] AS pkt_count, numbers[10] AS byte_count
FROM valued
