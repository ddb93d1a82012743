-- builds on: renamed_flow_records
SELECT *
FROM renamed_flow_records
WHERE flow_start IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND duration >= 0
