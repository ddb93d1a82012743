-- builds on: port_scans, ddos_targets, traffic_spikes, suspicious_connections
SELECT 'port_scan' AS threat, window_no, ip_src AS src_ip, ip_dst AS dst_ip, n_ports AS measure FROM port_scans
UNION ALL
SELECT 'ddos', window_no, NULL, ip_dst, n_sources FROM ddos_targets
UNION ALL
SELECT 'spike', window_no, NULL, NULL, byte_count FROM traffic_spikes
UNION ALL
SELECT 'connection', floor(start_us / 60000000)::BIGINT, src_ip, dst_ip, count(*)
FROM suspicious_connections
GROUP BY ALL
