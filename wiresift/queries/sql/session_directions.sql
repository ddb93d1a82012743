-- builds on: sessionized_packets, session_totals
WITH directed AS (
    SELECT session_id, coalesce(p.frame_len, 0) AS size,
           p.ip_src IS NOT DISTINCT FROM s.src_ip AND p.src_port IS NOT DISTINCT FROM s.src_port AS is_forward
    FROM sessionized_packets p JOIN session_totals s USING (session_id)
)
SELECT session_id, count(*) FILTER (is_forward) AS packets_fwd, count(*) FILTER (NOT is_forward) AS packets_bwd,
       coalesce(sum(size) FILTER (is_forward), 0)::BIGINT AS bytes_fwd,
       coalesce(sum(size) FILTER (NOT is_forward), 0)::BIGINT AS bytes_bwd,
       bytes_fwd / nullif(bytes_bwd + 1, 0) AS bytes_ratio, packets_fwd / (packets_bwd + 1) AS packets_ratio
FROM directed
GROUP BY session_id
