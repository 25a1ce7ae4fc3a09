"""Reference implementation of the WHATWG URL Standard's basic URL parser. It shares no code with the library's parser.

Each parser state is a method that takes the remaining input. Internationalized domain names get only common mappings.
"""

import ipaddress
import itertools
import string
import unicodedata
from urllib.parse import unquote

DEFAULT_PORTS = {
    "ftp": 21,
    "file": None,
    "http": 80,
    "https": 443,
    "ws": 80,
    "wss": 443,
}
QUERY_ENCODE_SET = ' "#<>'
PATH_ENCODE_SET = f"{QUERY_ENCODE_SET}?^`{{}}"
USERINFO_ENCODE_SET = f"{PATH_ENCODE_SET}/:;=@[\\]|"
FORBIDDEN_HOST_CHARS = set("\0\t\n\r #/:<>?@[\\]^|")
C0_CONTROLS = "".join(map(chr, range(0x20)))


def parse_url(text, base=None):
    try:
        return None if text is None else Url(text, base)
    except ValueError:
        return None


def encode(text, encode_set):
    return "".join(
        chr(b) if 0x20 <= b < 0x7F and chr(b) not in encode_set else f"%{b:02X}"
        for b in text.encode()
    )


def split_at_delimiter(text, delimiters):
    end = next(
        (i for i, character in enumerate(text) if character in delimiters), len(text)
    )
    return text[:end], text[end:]


def is_drive_letter(text, separators=":|"):
    return len(text) == 2 and text[0] in string.ascii_letters and text[1] in separators


def starts_with_drive_letter(text):
    return is_drive_letter(split_at_delimiter(text, "/\\?#")[0])


def number(text):
    digits, radix = (
        (text[2:], 16)
        if text.startswith("0x")
        else (text[1:], 8) if text.startswith("0") else (text, 10)
    )
    if not text or not set(digits) <= set("0123456789abcdef"[:radix]):
        return None
    return int(digits or "0", radix)


def ascii_label(label):
    if label.startswith("xn--"):
        decoded = label[4:].encode("ascii").decode("punycode")
        if (
            decoded.isascii()
            or ascii_label(unicodedata.normalize("NFKC", decoded).lower()) != label
        ):
            raise ValueError(label)
    if not label.isprintable() or "\N{REPLACEMENT CHARACTER}" in label:
        raise ValueError(label)
    return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"


def parse_host(text, is_special):
    if text.startswith("[") and text.endswith("]") and "%" not in text:
        return f"[{ipaddress.IPv6Address(text[1:-1])}]"
    if not is_special:
        if FORBIDDEN_HOST_CHARS & set(text):
            raise ValueError(text)
        return encode(text, "")
    domain = ".".join(
        map(
            ascii_label, unicodedata.normalize("NFKC", unquote(text)).lower().split(".")
        )
    )
    if not domain or set(domain) & {*FORBIDDEN_HOST_CHARS, *C0_CONTROLS, "%", "\x7f"}:
        raise ValueError(text)
    parts = domain.removesuffix(".").split(".")
    if not parts[-1].isdigit() and number(parts[-1]) is None:
        return domain
    *leading, last = numbers = list(map(number, parts))
    if (
        len(numbers) > 4
        or None in numbers
        or any(n > 255 for n in leading)
        or last >= 256 ** (5 - len(numbers))
    ):
        raise ValueError(text)
    return str(
        ipaddress.IPv4Address(
            last + sum(n * 256 ** (3 - i) for i, n in enumerate(leading))
        )
    )


class Url:
    def __init__(self, text, base):
        self.base = base
        self.login = ""
        self.host = None
        self.port = None
        self.path = []
        self.query = None
        self._scheme(
            "".join(
                character
                for character in text.strip(f"{C0_CONTROLS} ")
                if character not in "\t\n\r"
            )
        )

    @property
    def target(self):
        path = (
            self.path
            if isinstance(self.path, str)
            else "".join(f"/{segment}" for segment in self.path)
        )
        return path if self.query is None else f"{path}?{self.query}"

    def __str__(self):
        if self.host is None:
            return f"{self.scheme}:{'/.' * self.target.startswith('//')}{self.target}"
        return f"{self.scheme}://{self.login}{self.host}{'' if self.port is None else f':{self.port}'}{self.target}"

    @property
    def _slashes(self):
        return ("/", "\\") if self.scheme in DEFAULT_PORTS else ("/",)

    def _scheme(self, text):
        scheme = "".join(
            itertools.takewhile(
                f"{string.ascii_letters}{string.digits}+-.".__contains__, text
            )
        )
        if not scheme[:1].isalpha() or text[len(scheme) :][:1] != ":":
            return self._no_scheme(text)
        self.scheme, rest = scheme.lower(), text[len(scheme) + 1 :]
        if self.scheme == "file":
            return self._file(rest)
        if self.scheme in DEFAULT_PORTS:
            is_relative = self.base and self.base.scheme == self.scheme
            return (
                self._relative(rest)
                if is_relative
                else self._authority(rest.lstrip("/\\"))
            )
        if rest.startswith("/"):
            return (
                self._authority(rest[2:])
                if rest.startswith("//")
                else self._path(rest[1:])
            )
        opaque_path, rest = split_at_delimiter(rest, "?#")
        self.path = encode(opaque_path[:-1], "") + encode(opaque_path[-1:], " ")
        return self._query(rest)

    def _no_scheme(self, text):
        if not self.base or (
            isinstance(self.base.path, str) and not text.startswith("#")
        ):
            raise ValueError(text)
        self.scheme = self.base.scheme
        return self._file(text) if self.scheme == "file" else self._relative(text)

    def _relative(self, text):
        if text.startswith(self._slashes) and text[1:].startswith(self._slashes):
            return self._authority(
                text.lstrip("/\\") if self.scheme in DEFAULT_PORTS else text[2:]
            )
        self.login, self.host, self.port = (
            self.base.login,
            self.base.host,
            self.base.port,
        )
        return (
            self._path(text[1:])
            if text.startswith(self._slashes)
            else self._beside_base(text)
        )

    def _beside_base(self, text):
        self.path, self.query = self.base.path[:], self.base.query
        if not split_at_delimiter(text, "?#")[0]:
            return self._query(text)
        self.query = None
        if self.scheme == "file" and starts_with_drive_letter(text):
            self.path = []
        self._shorten()
        return self._path(text)

    def _authority(self, text):
        authority, rest = split_at_delimiter(text, ["?", "#", *self._slashes])
        userinfo, _, host_port = authority.rpartition("@")
        user, _, password = (
            encode(part, USERINFO_ENCODE_SET) for part in userinfo.partition(":")
        )
        self.login = f"{user}:{password}@" if password else user and f"{user}@"
        ipv6_end = host_port.find("]") + 1 if host_port.startswith("[") else 0
        host, _, port = host_port[ipv6_end:].partition(":")
        host = host_port[:ipv6_end] + host
        if (
            (authority and not host)
            or not set(port) <= set(string.digits)
            or int(port or 0) > 65535
        ):
            raise ValueError(text)
        self.host = parse_host(host, self.scheme in DEFAULT_PORTS)
        self.port = (
            int(port) if port and int(port) != DEFAULT_PORTS.get(self.scheme) else None
        )
        return self._path_start(rest)

    def _file(self, text):
        self.host, has_file_base = "", self.base and self.base.scheme == "file"
        if text.startswith(self._slashes) and text[1:].startswith(self._slashes):
            host, rest = split_at_delimiter(text[2:], "/\\?#")
            if is_drive_letter(host):
                return self._path(text[2:])
            self.host = (
                ""
                if not host or parse_host(host, True) == "localhost"
                else parse_host(host, True)
            )
            return self._path_start(rest)
        self.host = self.base.host if has_file_base else ""
        if not text.startswith(self._slashes):
            return self._beside_base(text) if has_file_base else self._path(text)
        if (
            has_file_base
            and not starts_with_drive_letter(text[1:])
            and is_drive_letter(self.base.path[0], ":")
        ):
            self.path = self.base.path[:1]
        return self._path(text[1:])

    def _path_start(self, text):
        if text.startswith(self._slashes):
            return self._path(text[1:])
        return self._path(text) if self.scheme in DEFAULT_PORTS else self._query(text)

    def _path(self, text):
        while True:
            segment, text = split_at_delimiter(text, ["?", "#", *self._slashes])
            normalized = segment.lower().replace("%2e", ".")
            is_last = not text.startswith(self._slashes)
            if normalized == "..":
                self._shorten()
            if normalized in (".", ".."):
                self.path += [""] * is_last
            elif self.scheme == "file" and not self.path and is_drive_letter(segment):
                self.path.append(f"{segment[0]}:")
            else:
                self.path.append(encode(segment, PATH_ENCODE_SET))
            if is_last:
                return self._query(text)
            text = text[1:]

    def _shorten(self):
        if not (
            self.scheme == "file"
            and len(self.path) == 1
            and is_drive_letter(self.path[0], ":")
        ):
            self.path = self.path[:-1]

    def _query(self, text):
        if text.startswith("?"):
            self.query = encode(
                split_at_delimiter(text[1:], "#")[0],
                QUERY_ENCODE_SET + "'" * (self.scheme in DEFAULT_PORTS),
            )
