-- builds on: device_connections
SELECT origin, connection_id, src_ip, dst_ip, start_us / 1e6 AS flow_start, (end_us - start_us) / 1e6 AS duration,
       pkt_count, byte_count
FROM device_connections
