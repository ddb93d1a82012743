-- builds on: session_totals
WITH checked AS (
    SELECT session_id, src_ip, dst_ip, dst_port, start_us, pkt_count, byte_count,
           if(byte_count > 1000000 AND end_us - start_us < 60000000, ['exfil'], [])
           || if(pkt_count * 1000 > end_us - start_us AND pkt_count > 3, ['flood'], [])
           || if(pkt_count <= 3 AND end_us - start_us < 1000000, ['scan'], []) AS reasons
    FROM session_totals
    WHERE start_us IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
)
SELECT * FROM checked WHERE len(reasons) > 0
