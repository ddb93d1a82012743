"""Read Parquet tables from a data directory, where table `name` is the file or directory `name.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.flows import standardize_flows
from wiresift.operators.packets import standardize_packets

# Streaming reads cannot infer a schema, so tables that are also streamed need an explicit one.
PACKETS_SCHEMA = (
    "source_file string, frame_no bigint, ts_us bigint, ip_src string, ip_dst string, tcp_srcport int,"
    " tcp_dstport int, udp_srcport int, udp_dstport int, ip_proto int, frame_len int, ip_ttl int, tcp_flags string,"
    " tcp_window_size_value int, tcp_analysis_ack_rtt double, icmp_type int, dns_qry_name string,"
    " http_request_method string, mqtt_msgtype int"
)
FLOW_RECORDS_SCHEMA = (
    "pkseqid bigint, stime double, ltime double, dur double, proto string, saddr string, daddr string, sport int,"
    " dport int, pkts bigint, bytes bigint, state string, category string, subcategory string, spkts bigint,"
    " dpkts bigint, sbytes bigint, dbytes bigint, rate double, sensor string, export_version int, vlan int"
)
NEW_FLOWS_SCHEMA = (
    "session_id bigint, flow_start double, flow_end double, duration double, proto_name string, src_ip string,"
    " dst_ip string, src_port int, dst_port int, pkt_count bigint, byte_count bigint, tcp_state string,"
    " spkts bigint, dpkts bigint, rate double, export_version int, vlan int"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoder's `packets` table and convert it to the standard schema."""
    return standardize_packets(read_table(spark, data_dir, "packets"))


def read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exporter's labelled `flow_records` table with the dataset's standard column names."""
    return standardize_flows(read_table(spark, data_dir, "flow_records"))
