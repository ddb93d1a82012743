"""SQL expressions for IP addresses, ports, protocols and TCP flags."""

# Bits of the TCP flag mask.
FIN = 0x01
SYN = 0x02
RST = 0x04
PSH = 0x08
ACK = 0x10

# IP protocol numbers and their names.
ICMP, TCP, UDP, ICMPV6 = 1, 6, 17, 58
PROTOCOL_NAMES = {ICMP: "ICMP", TCP: "TCP", UDP: "UDP", ICMPV6: "ICMPv6"}

# Plaintext and encrypted ports of the IoT protocols MQTT and CoAP.
IOT_PORTS = (1883, 8883, 5683, 5684)

# Lower bounds of the IANA registered and dynamic port ranges.
FIRST_REGISTERED_PORT = 1024
FIRST_DYNAMIC_PORT = 49152


def flow_key(
    ip_src: str, ip_dst: str, src_port: str, dst_port: str, protocol: str
) -> str:
    """Build a bidirectional five-tuple key, such as `10.0.0.1_10.0.0.2_80_50000_6`.

    Addresses and ports are sorted independently. Missing parts become `NA`; if either address is null, both do.
    """
    addresses = f"if({ip_src} <= {ip_dst}, concat({ip_src}, '_', {ip_dst}), concat({ip_dst}, '_', {ip_src}))"
    numeric_parts = (
        f"least({src_port}, {dst_port})",
        f"greatest({src_port}, {dst_port})",
        protocol,
    )
    formatted_parts = ", ".join(
        f"coalesce(string({value}), 'NA')" for value in numeric_parts
    )
    return f"concat_ws('_', coalesce({addresses}, 'NA_NA'), {formatted_parts})"


def has_flag(mask: str, flag: int) -> str:
    """Check whether a flag is set in a bitmask; false for a null mask."""
    return f"(coalesce({mask}, 0) & {flag} != 0)"


def wrapped_difference(later: str, earlier: str) -> str:
    """Return the signed difference between two 32-bit counter values, accounting for wraparound."""
    return f"(pmod({later} - {earlier} + {2**31}, {2**32}) - {2**31})"


def port_class(port: str) -> str:
    return f"""CASE WHEN {port} >= {FIRST_DYNAMIC_PORT} THEN 'dynamic'
                    WHEN {port} >= {FIRST_REGISTERED_PORT} THEN 'registered'
                    WHEN {port} IS NOT NULL THEN 'well_known'
                    ELSE 'unknown' END"""


def protocol_name(protocol: str) -> str:
    """Map a protocol number to its name. Unmapped numbers are cast to string, and null becomes `Unknown`."""
    cases = " ".join(
        f"WHEN {number} THEN '{name}'" for number, name in PROTOCOL_NAMES.items()
    )
    return f"CASE {protocol} {cases} ELSE coalesce(string({protocol}), 'Unknown') END"


def is_iot_port(port: str) -> str:
    return f"coalesce({port} IN {IOT_PORTS}, false)"
