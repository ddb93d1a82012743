-- builds on: source_timing
SELECT * EXCLUDE (packet_no) FROM source_timing
