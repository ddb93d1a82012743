-- builds on: sessionized_packets
SELECT session_id, flow_id,
       first(ip_src ORDER BY flow_pos) AS src_ip, first(ip_dst ORDER BY flow_pos) AS dst_ip,
       first(src_port ORDER BY flow_pos) AS src_port, first(dst_port ORDER BY flow_pos) AS dst_port,
       first(ip_proto ORDER BY flow_pos) AS proto, first(source_file ORDER BY flow_pos) AS source_file,
       min(ts_us) AS start_us, max(ts_us) AS end_us, (max(ts_us) - min(ts_us)) / 1e6 AS duration,
       count(*) AS pkt_count, coalesce(sum(frame_len), 0)::BIGINT AS byte_count,
       avg(frame_len) AS mean_pkt_len, min(frame_len)::DOUBLE AS min_pkt_len,
       max(frame_len)::DOUBLE AS max_pkt_len, stddev_samp(frame_len) AS std_pkt_len
FROM sessionized_packets
GROUP BY session_id, flow_id
