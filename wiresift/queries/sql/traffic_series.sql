-- builds on: keyed_packets
SELECT window_no, count(frame_no) AS pkt_count, coalesce(sum(frame_len), 0)::BIGINT AS byte_count,
       count(DISTINCT ip_src) AS n_sources
FROM (SELECT unnest(generate_series(min(window_no), max(window_no))) AS window_no FROM keyed_packets)
LEFT JOIN keyed_packets USING (window_no)
GROUP BY window_no
