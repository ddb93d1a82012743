-- builds on: keyed_packets, traffic_spikes
WITH pairs AS (
    SELECT window_no, ip_src, ip_dst, count(*) AS pkt_count, coalesce(sum(frame_len), 0)::BIGINT AS byte_count
    FROM keyed_packets
    WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL
    GROUP BY ALL
)
SELECT window_no,
       row_number() OVER (PARTITION BY window_no ORDER BY pairs.byte_count DESC, ip_src, ip_dst)::INTEGER AS rank_no,
       ip_src, ip_dst, pkt_count, pairs.byte_count, pairs.byte_count / nullif(spike.byte_count, 0) AS share
FROM pairs JOIN traffic_spikes spike USING (window_no)
QUALIFY rank_no <= 5
