-- builds on: valid_flow_records
SELECT saddr AS src_ip, count(*) AS connections, coalesce(sum(pkts), 0)::BIGINT AS pkt_count,
       coalesce(sum(bytes), 0)::BIGINT AS byte_count, sum(dur) AS total_duration,
       count(DISTINCT daddr) AS n_peers, count(DISTINCT dport) AS n_ports,
       count(*) / greatest(1, max(stime) - min(stime)) AS request_rate
FROM valid_flow_records
GROUP BY saddr
