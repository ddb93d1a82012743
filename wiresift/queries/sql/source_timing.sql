-- builds on: keyed_packets
WITH gaps AS (
    SELECT ip_src, row_number() OVER sent AS source_pos, source_file, frame_no,
           (ts_us - lag(ts_us) OVER sent) / 1e6 AS iat, packet_no
    FROM keyed_packets
    WINDOW sent AS (PARTITION BY ip_src ORDER BY ts_us NULLS FIRST, packet_no)
)
SELECT *, stddev_samp(iat) OVER (PARTITION BY ip_src) / (avg(iat) OVER (PARTITION BY ip_src) + 1e-6) AS iat_cv
FROM gaps
