"""The HTTP client that Spark tasks use to fetch from live servers."""

import urllib.error
import urllib.request
from collections.abc import Callable
from typing import NamedTuple

from trawline.settings import USER_AGENT

MAX_BODY_BYTES = 2**26


class Response(NamedTuple):
    """The result of a GET request. Fields match the columns of the response archive."""

    http_status: int | None = None
    final_url: str | None = None
    content_type: str | None = None
    body: str | None = None
    error: str | None = None


# A client is called from multiple threads, with one canonical URL per call. Any exception counts as a failed request.
Client = Callable[[str], Response]
ClientFactory = Callable[[], Client]


def standard_client(
    agent: str = USER_AGENT,
    timeout_s: float = 30.0,
    handlers: tuple = (),
    max_body_bytes: int = MAX_BODY_BYTES,
) -> Client:
    """Create a client that follows redirects and reads the body of 2xx responses only.

    Only HTTP and HTTPS are supported, so a `file:` link cannot read an executor's disk. `handlers` are additional
    `urllib` handlers, such as a proxy. Responses can be unbounded, so a body larger than `max_body_bytes` fails the
    request with an explicit error; it is never silently truncated.
    """
    opener = urllib.request.OpenerDirector()
    opener.addheaders = [("User-Agent", agent)]
    for handler in (
        *handlers,
        urllib.request.HTTPHandler(),
        urllib.request.HTTPSHandler(),
        urllib.request.UnknownHandler(),
        urllib.request.HTTPRedirectHandler(),
        urllib.request.HTTPDefaultErrorHandler(),
        urllib.request.HTTPErrorProcessor(),
    ):
        opener.add_handler(handler)

    def get(url: str) -> Response:
        try:
            with opener.open(url, timeout=timeout_s) as response:
                metadata = (
                    response.status,
                    response.url,
                    response.headers["Content-Type"],
                )
                body = response.read(max_body_bytes + 1)
                if len(body) > max_body_bytes:
                    return Response(
                        *metadata, error=f"the body exceeds {max_body_bytes} bytes"
                    )
                # Read to EOF to detect a body that is shorter than its declared Content-Length.
                return Response(
                    *metadata,
                    _decode(
                        body + response.read(),
                        response.headers.get_content_charset("utf-8"),
                    ),
                )
        except urllib.error.HTTPError as http_error:
            with http_error:
                return Response(
                    http_error.status,
                    http_error.url,
                    http_error.headers["Content-Type"],
                )

    return get


def _decode(body: bytes, charset: str) -> str:
    try:
        # Some codecs, such as UTF-7, can produce lone surrogates, which are invalid in Spark strings.
        return body.decode(charset, "replace").encode("utf-8", "replace").decode()
    except LookupError:
        return body.decode("utf-8", "replace")
