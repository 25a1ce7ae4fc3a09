"""Column helpers for the fetch status, a struct of `kind`, `http_code` and `error`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status kinds and error message prefixes, as they appear on the result queue.
SUCCESS = "Success"
HTTP_ERROR = "HttpError"
FETCH_ERROR = "FetchError"
REQUEST_ERROR_PREFIX = "Request error: "
URL_ERROR_PREFIX = "URL parsing error: "

TOO_MANY_REQUESTS = 429


def make_status(
    kind: str, http_code: Column | None = None, error: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(http_code).cast("int").alias("http_code"),
        F.lit(error).cast("string").alias("error"),
    )


def has_kind(kind: str) -> Column:
    """Return whether the row's `status` has the given kind. The result is never null."""
    return F.col("status.kind").eqNullSafe(kind)


def is_success_with_body() -> Column:
    """Return whether the fetch succeeded and `content` is not null."""
    return has_kind(SUCCESS) & F.col("content").isNotNull()


def is_throttled() -> Column:
    return has_kind(HTTP_ERROR) & F.col("status.http_code").eqNullSafe(
        TOO_MANY_REQUESTS
    )


def stored_code() -> Column:
    """Map `status` to the HTTP code stored in the page table: 200 for any success, null if there was no response."""
    return F.when(has_kind(SUCCESS), 200).when(
        has_kind(HTTP_ERROR), F.col("status.http_code")
    )


def content_hash() -> Column:
    """Return the SHA-256 hex digest of `content`. Operators compare and shuffle the hash instead of the body."""
    return F.sha2("content", 256)
