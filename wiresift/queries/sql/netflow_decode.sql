-- Two hexadecimal digits are one byte. The header has 24 bytes and a record 48.
WITH datagrams AS (
    SELECT min(datagram_id) AS datagram_id, exporter, hex(payload) AS digits,
           TRY_CAST('0x' || digits[5:8] AS INTEGER) AS n_records
    FROM netflow_datagrams
    GROUP BY exporter, payload
), sound AS MATERIALIZED (
    SELECT * FROM datagrams
    WHERE digits[1:4] = '0005' AND n_records BETWEEN 1 AND 30 AND length(digits) = 48 + 96 * n_records
), records AS (
    SELECT datagram_id, record_no::INTEGER AS record_no, exporter, substr(digits, 96 * record_no - 47, 96) AS record,
           ('0x' || digits[9:16])::BIGINT AS uptime_ms,
           ('0x' || digits[17:24])::BIGINT * 1000000 + ('0x' || digits[25:32])::BIGINT // 1000 AS export_us,
           greatest(('0x' || digits[45:48])::BIGINT & 16383, 1) AS one_in
    FROM (SELECT *, unnest(generate_series(1, n_records)) AS record_no FROM sound)
), aged AS (
    SELECT *, [((uptime_ms - ('0x' || substr(record, place, 8))::BIGINT + 2147483648) & 4294967295) - 2147483648
               FOR place IN [49, 57]] AS ages_ms
    FROM records
)
SELECT datagram_id, record_no, exporter,
       array_to_string([('0x' || substr(record, place, 2))::INTEGER FOR place IN [1, 3, 5, 7]], '.') AS src_ip,
       array_to_string([('0x' || substr(record, place, 2))::INTEGER FOR place IN [9, 11, 13, 15]], '.') AS dst_ip,
       ('0x' || record[65:68])::INTEGER AS src_port, ('0x' || record[69:72])::INTEGER AS dst_port,
       ('0x' || record[77:78])::INTEGER AS proto, ('0x' || record[75:76])::INTEGER AS tcp_flags,
       export_us - 1000 * ages_ms[1] AS start_us, export_us - 1000 * ages_ms[2] AS end_us,
       ('0x' || record[33:40])::BIGINT * one_in AS pkt_count, ('0x' || record[41:48])::BIGINT * one_in AS byte_count
FROM aged
