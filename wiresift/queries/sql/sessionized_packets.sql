-- builds on: keyed_packets
WITH gaps AS (
    SELECT *, row_number() OVER flow AS flow_pos, ts_us - lag(ts_us) OVER flow AS gap_us
    FROM keyed_packets
    WINDOW flow AS (PARTITION BY flow_id ORDER BY ts_us NULLS FIRST, packet_no)
)
SELECT *,
       flow_id || '_' || sum((gap_us IS NULL OR gap_us > 120000000)::INTEGER)
           OVER (PARTITION BY flow_id ORDER BY flow_pos) AS session_id
FROM gaps
