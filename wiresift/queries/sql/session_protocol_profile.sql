-- builds on: sessionized_packets
WITH counted AS (
    SELECT *, count(icmp_type) OVER (PARTITION BY session_id, icmp_type) AS same_type FROM sessionized_packets
)
SELECT session_id, avg(ip_ttl) AS mean_ttl, min(ip_ttl)::DOUBLE AS min_ttl,
       avg(tcp_window_size_value) AS mean_win_size,
       avg(tcp_analysis_ack_rtt) FILTER (isfinite(tcp_analysis_ack_rtt)) AS mean_ack_rtt,
       bit_or(flags) AS tcp_flags_agg,
       coalesce(bool_or(flags & 2 > 0), false)::INTEGER AS has_syn,
       coalesce(bool_or(flags & 1 > 0), false)::INTEGER AS has_fin,
       coalesce(bool_or(flags & 4 > 0), false)::INTEGER AS has_rst,
       coalesce(bool_or(flags & 8 > 0), false)::INTEGER AS has_psh,
       coalesce(bool_or(flags & 16 > 0), false)::INTEGER AS has_ack,
       first(icmp_type ORDER BY same_type DESC, icmp_type) AS icmp_type_mode,
       (count(dns_qry_name) > 0)::INTEGER AS has_dns,
       (count(http_request_method) > 0)::INTEGER AS has_http,
       (count(mqtt_msgtype) > 0)::INTEGER AS has_mqtt
FROM counted
GROUP BY session_id
