"""Canonicalization of uncommon URL authorities: userinfo, IP addresses, internationalized hosts and rare schemes."""

import ipaddress
import re
from urllib.parse import unquote

from trawline.functions.domains import domain_to_ascii

# Default ports of the schemes that require a host.
DEFAULT_PORTS = {"ftp": 21, "http": 80, "https": 443, "ws": 80, "wss": 443}

# Characters to percent-encode in userinfo and in opaque hosts (hosts of non-special schemes).
USERINFO_UNSAFE = re.compile(r"""[^!-~]+|["<>^`{}/:;=@\[\\\]|]""")
OPAQUE_UNSAFE = re.compile(r"[^ -~]+")

FORBIDDEN_IN_HOST = re.compile(r"[\x00 #/:<>?@\[\\\]^|]")
FORBIDDEN_IN_DOMAIN = re.compile(r"[\x00- #%/:<>?@\[\\\]^|\x7f]")
HOST_PORT_PATTERN = re.compile(r"(\[[^\]]*\]|[^:]*)(?::(?:0*([0-9]{1,5}))?)?")
IPV4_NUMBER_PATTERN = re.compile(r"[0-9]+|0x[0-9a-f]*")


def canonicalize_authority(authority: str, scheme: str) -> str:
    """Canonicalize the part of a URL between `//` and the path. Raises ValueError with the reason if it is invalid."""
    if scheme == "file":
        host = authority and _host(authority, special=True)
        return "" if host == "localhost" else host
    userinfo, _, host_port = authority.rpartition("@")
    match = HOST_PORT_PATTERN.fullmatch(host_port)
    if not match or int(match[2] or 0) > 65535:
        raise ValueError("bad port")
    if not match[1] and (authority or scheme in DEFAULT_PORTS):
        raise ValueError("no host")
    host = _host(match[1], scheme in DEFAULT_PORTS)
    if match[2] and int(match[2]) != DEFAULT_PORTS.get(scheme):
        host = f"{host}:{match[2]}"
    credentials = userinfo and ":".join(
        _percent_encode(part, USERINFO_UNSAFE) for part in userinfo.split(":", 1)
    ).removesuffix(":")
    return f"{credentials}@{host}" if credentials else host


def _percent_encode(text: str, unsafe_pattern: re.Pattern) -> str:
    return unsafe_pattern.sub(
        lambda match: "%" + match[0].encode().hex("%").upper(), text
    )


def _host(raw_host: str, special: bool) -> str:
    if re.fullmatch(r"\[[0-9A-Fa-f:.]+\]", raw_host):
        address = ipaddress.IPv6Address(raw_host[1:-1])
        high, low = divmod(int(address) % 2**32, 2**16)
        return (
            f"[::ffff:{high:x}:{low:x}]"
            if address.ipv4_mapped
            else f"[{address.compressed}]"
        )
    if not special:
        if FORBIDDEN_IN_HOST.search(raw_host):
            raise ValueError("bad character in host")
        return _percent_encode(raw_host, OPAQUE_UNSAFE)
    domain = domain_to_ascii(unquote(raw_host))
    if not domain or FORBIDDEN_IN_DOMAIN.search(domain):
        raise ValueError("bad character in host")
    labels = domain.removesuffix(".").split(".")
    return _parse_ipv4(labels) if IPV4_NUMBER_PATTERN.fullmatch(labels[-1]) else domain


def _parse_ipv4(labels: list[str]) -> str:
    if len(labels) > 4 or not all(map(IPV4_NUMBER_PATTERN.fullmatch, labels)):
        raise ValueError("bad IPv4 address")
    *octets, last = (
        int(n[2:] or "0", 16) if n[:2] == "0x" else int(n, 8 if n[0] == "0" else 10)
        for n in labels
    )
    if max(octets, default=0) > 255 or last >= 256 ** (4 - len(octets)):
        raise ValueError("bad IPv4 address")
    return ".".join(map(str, [*octets, *last.to_bytes(4 - len(octets))]))
