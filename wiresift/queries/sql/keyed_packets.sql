-- Packets with unified ports, parsed flags, their minute, their flow, and a number that tells copies apart.
WITH ported AS (
    SELECT *, row_number() OVER (ORDER BY source_file, frame_no) AS packet_no,
           coalesce(tcp_srcport, udp_srcport) AS src_port,
           coalesce(tcp_dstport, udp_dstport) AS dst_port,
           regexp_extract(lower(trim(tcp_flags, ' ')), '^(?:0x)?0*([0-9a-f]{1,8})$', 1) AS flag_digits
    FROM packets
)
SELECT *,
       TRY_CAST(TRY_CAST('0x' || nullif(flag_digits, '') AS BIGINT) AS INTEGER) AS flags,
       floor(ts_us / 60000000)::BIGINT AS window_no,
       concat_ws('_',
           CASE WHEN ip_src IS NULL OR ip_dst IS NULL THEN 'NA_NA'
                ELSE least(ip_src, ip_dst) || '_' || greatest(ip_src, ip_dst) END,
           coalesce(least(src_port, dst_port)::VARCHAR, 'NA'),
           coalesce(greatest(src_port, dst_port)::VARCHAR, 'NA'),
           coalesce(ip_proto::VARCHAR, 'NA')) AS flow_id
FROM ported
