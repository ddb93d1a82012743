-- builds on: netflow_decode, system_log_parse
WITH reports AS (
    SELECT 'netflow' AS origin, exporter AS device, datagram_id AS message_no, record_no, src_ip, dst_ip, src_port,
           dst_port, proto::VARCHAR AS proto, start_us, end_us, pkt_count, byte_count
    FROM netflow_decode
    UNION ALL
    SELECT 'syslog', host, line_id, NULL, src_ip, dst_ip, src_port, dst_port, proto, ts_us - 1000 * duration_ms, ts_us,
           pkt_count, byte_count
    FROM system_log_parse
    WHERE app = 'firewall'
), keyed AS (
    SELECT *, row_number() OVER (ORDER BY start_us, message_no, record_no) AS report_no,
           dense_rank() OVER (ORDER BY origin, device, least(src_ip, dst_ip), greatest(src_ip, dst_ip),
                                       least(src_port, dst_port), greatest(src_port, dst_port), proto) AS flow_no
    FROM reports
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND start_us <= end_us
), marked AS (
    SELECT *, coalesce(start_us - max(end_us) OVER earlier > 120000000, true) AS begins
    FROM keyed
    WINDOW earlier AS (PARTITION BY flow_no ORDER BY report_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), totals AS (
    SELECT opener AS report_no, max(end_us) AS end_us, coalesce(sum(pkt_count), 0)::BIGINT AS pkt_count,
           coalesce(sum(byte_count), 0)::BIGINT AS byte_count
    FROM (SELECT *, max(report_no) FILTER (begins) OVER (PARTITION BY flow_no ORDER BY report_no) AS opener FROM marked)
    GROUP BY opener
)
SELECT origin, concat_ws('_', message_no, record_no) AS connection_id, src_ip, dst_ip, start_us, totals.end_us,
       totals.pkt_count, totals.byte_count
FROM totals JOIN keyed USING (report_no)
