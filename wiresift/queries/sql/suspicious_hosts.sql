-- builds on: session_totals, suspicious_connections
WITH sources AS (
    SELECT s.src_ip, count(reasons) AS n_flagged, count(*) FILTER (list_contains(reasons, 'scan')) AS n_scan,
           count(*) FILTER (list_contains(reasons, 'flood')) AS n_flood,
           count(*) FILTER (list_contains(reasons, 'exfil')) AS n_exfil,
           count(DISTINCT flagged.dst_ip) AS n_targets, count(*) AS n_sessions
    FROM session_totals s LEFT JOIN suspicious_connections flagged USING (session_id)
    WHERE s.start_us IS NOT NULL AND s.src_ip IS NOT NULL AND s.dst_ip IS NOT NULL
    GROUP BY s.src_ip
)
SELECT row_number() OVER (ORDER BY n_flagged DESC, src_ip)::INTEGER AS rank_no, *
FROM sources
WHERE n_flagged > 0
QUALIFY rank_no <= 20
