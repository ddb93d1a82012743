-- builds on: keyed_packets
SELECT flow_id, count(*) AS pkt_count, count(DISTINCT source_file) AS n_files,
       min(ts_us) AS first_us, max(ts_us) AS last_us
FROM keyed_packets
GROUP BY flow_id
