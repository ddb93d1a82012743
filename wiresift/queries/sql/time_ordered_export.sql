SELECT row_number() OVER (ORDER BY ts_us NULLS FIRST, source_file, frame_no) AS row_no, ts_us, source_file, frame_no
FROM packets
