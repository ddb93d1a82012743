-- builds on: sessionized_packets
SELECT flow_id, flow_pos, source_file, frame_no, gap_us, session_id FROM sessionized_packets
