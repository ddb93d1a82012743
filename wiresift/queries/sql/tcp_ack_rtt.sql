WITH complete AS (
    SELECT DISTINCT *, tcp_len::BIGINT + (tcp_flags & 2 > 0)::INTEGER + (tcp_flags & 1) AS size
    FROM tcp_segments
    WHERE COLUMNS(*) IS NOT NULL
), sent AS (
    SELECT *, (tcp_seq + size) % 4294967296 AS expected
    FROM complete
    WHERE size > 0
    QUALIFY frame_no = min(frame_no) OVER (PARTITION BY source_file, ip_src, src_port, ip_dst, dst_port, expected)
)
SELECT s.source_file, a.frame_no AS ack_frame_no, s.frame_no AS segment_frame_no, (a.ts_us - s.ts_us) / 1e6 AS ack_rtt
FROM sent s
JOIN complete a ON a.source_file = s.source_file AND a.tcp_ack = s.expected AND a.frame_no > s.frame_no
     AND a.ip_src = s.ip_dst AND a.src_port = s.dst_port AND a.ip_dst = s.ip_src AND a.dst_port = s.src_port
WHERE a.tcp_flags & 16 > 0
QUALIFY a.frame_no = min(a.frame_no) OVER (PARTITION BY s.source_file, s.frame_no)
