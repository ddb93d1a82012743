SELECT pkseqid AS session_id, CASE WHEN isfinite(stime) THEN stime END AS flow_start,
       CASE WHEN isfinite(ltime) THEN ltime END AS flow_end, CASE WHEN isfinite(dur) THEN dur END AS duration,
       proto AS proto_name, saddr AS src_ip, daddr AS dst_ip, sport AS src_port, dport AS dst_port,
       pkts AS pkt_count, bytes AS byte_count, state AS tcp_state, category AS label, subcategory AS sub_label,
       spkts, dpkts, sbytes, dbytes, CASE WHEN isfinite(rate) THEN rate END AS rate, sensor, export_version, vlan,
       (lower(category) != 'normal')::INTEGER AS is_attack, 'csv_import' AS source_file
FROM flow_records
