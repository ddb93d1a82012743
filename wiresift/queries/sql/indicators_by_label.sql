-- builds on: valid_sessions
SELECT label, count(*) AS n_sessions, count(*) FILTER (scan_indicator = 1) AS n_scan,
       count(*) FILTER (flood_indicator = 1) AS n_flood,
       count(*) FILTER (flood_indicator = 1 AND pkt_count > 3) AS n_sustained_flood,
       count(*) FILTER (exfil_indicator = 1) AS n_exfil
FROM valid_sessions
GROUP BY label
