-- builds on: session_features
SELECT * FROM session_features WHERE flow_start IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
