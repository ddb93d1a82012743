-- builds on: keyed_packets
WITH gaps AS (
    SELECT flow_id, ts_us, row_number() OVER flow AS flow_pos, ts_us - lag(ts_us) OVER flow AS gap_us
    FROM keyed_packets
    WHERE ts_us IS NOT NULL AND ip_src IS NOT NULL AND ip_dst IS NOT NULL
    WINDOW flow AS (PARTITION BY flow_id ORDER BY ts_us, packet_no)
), numbered AS (
    SELECT *, sum((gap_us IS NULL OR gap_us > timeout_sec * 1000000)::INTEGER)
                  OVER (PARTITION BY timeout_sec, flow_id ORDER BY flow_pos) AS session_no
    FROM (SELECT *, unnest([30, 60, 120]) AS timeout_sec FROM gaps)
), sessions AS (
    SELECT timeout_sec, flow_id, session_no, count(*) AS size, (max(ts_us) - min(ts_us)) / 1e6 AS duration
    FROM numbered
    GROUP BY ALL
)
SELECT timeout_sec, count(flow_id) AS n_sessions, count(*) FILTER (size = 1) AS n_single,
       count(DISTINCT flow_id) FILTER (session_no > 1) AS n_split_flows,
       max(size) AS max_pkt_count, avg(duration) AS mean_duration
FROM (SELECT unnest([30, 60, 120]) AS timeout_sec) LEFT JOIN sessions USING (timeout_sec)
GROUP BY timeout_sec
