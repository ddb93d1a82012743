-- builds on: session_totals
SELECT session_id,
       CASE WHEN regexp_matches(lower(source_file), 'ddos') THEN 'DDoS'
            WHEN regexp_matches(lower(source_file), 'dos') THEN 'DoS'
            WHEN regexp_matches(lower(source_file), 'recon|scan') THEN 'Reconnaissance'
            WHEN regexp_matches(lower(source_file), 'theft|keylog|exfil') THEN 'Theft'
            WHEN regexp_matches(lower(source_file), 'normal|benign') THEN 'Normal'
            ELSE 'Unknown' END AS label,
       (label != 'Normal')::INTEGER AS is_attack,
       CASE WHEN start_us IS NOT NULL THEN (pkt_count <= 3 AND end_us - start_us < 1000000)::INTEGER END
           AS scan_indicator,
       (pkt_count * 1000 > end_us - start_us)::INTEGER AS flood_indicator,
       (byte_count > 1000000 AND end_us - start_us < 60000000)::INTEGER AS exfil_indicator
FROM session_totals
