-- builds on: sessionized_packets
SELECT session_id, count(gap_us) AS n_gaps, avg(gap_us) / 1e6 AS mean_iat, stddev_samp(gap_us) / 1e6 AS std_iat,
       min(gap_us) / 1e6 AS min_iat, max(gap_us) / 1e6 AS max_iat,
       stddev_samp(gap_us) / 1e6 / greatest(avg(gap_us) / 1e6, 1e-9) AS iat_cv
FROM sessionized_packets
GROUP BY session_id
