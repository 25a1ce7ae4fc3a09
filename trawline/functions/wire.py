"""Wire formats for the URL queue and the result queue.

A URL message is a plain UTF-8 URL. A result message is a JSON object whose `status` is a string or an object:

    {"source_url":"u","status":"Success","content":"x","discovered_urls":["a"]}
    {"source_url":"u","status":{"HttpError":404},"content":null,"discovered_urls":[]}
    {"source_url":"u","status":{"FetchError":"e"},"content":null,"discovered_urls":[]}

If the body is held in the content store, `content` is null and three additional fields point to the body.

The decoders keep every message and add a `reason` column: null for a valid message, otherwise the rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.status import (
    FETCH_ERROR,
    HTTP_ERROR,
    SUCCESS,
    has_kind,
    make_status,
)
from trawline.functions.urls import filter_web_urls
from trawline.plans.compute import evaluate_once, let

RESULT_FIELDS = ("source_url", "status", "content", "discovered_urls")
POINTER_FIELDS = ("content_type", "content_key", "location")
MAX_HTTP_CODE = 65535

# Control characters with no short JSON escape whose hex code contains a letter, which Spark writes in uppercase.
_CONTROL_CODES_WITH_HEX_LETTERS = (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))
# Matches the next unpaired surrogate escape, capturing the preceding text as group 1.
_LONE_SURROGATE = (
    r"(?is)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+)\\ud[0-9a-f]{3}"
)
_STRING_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in RESULT_FIELDS)
_FRAMED_SCHEMA = f"items array<struct<{', '.join(f'{name} variant' for name in RESULT_FIELDS)}>>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxStringLen": str(2**31 - 1),
}


def _payload_text() -> Column:
    return F.col("payload").cast("string")


def _payload_error_reason() -> Column:
    return F.when(F.col("payload").isNull(), "no_payload").when(
        ~F.is_valid_utf8(_payload_text()), "not_utf8"
    )


def decode_url_messages(messages_df: DataFrame) -> DataFrame:
    """Decode the payload as text into `source_url`, without trimming it or validating it as a URL."""
    validated_df = messages_df.withColumn("reason", _payload_error_reason())
    return validated_df.withColumn(
        "source_url", F.when(F.col("reason").isNull(), _payload_text())
    )


def filter_web_url_messages(messages_df: DataFrame) -> DataFrame:
    """Keep URL messages that contain an HTTP(S) URL, adding its canonical `url` and `host`."""
    return filter_web_urls(
        decode_url_messages(messages_df).drop("payload"), "source_url"
    )


def unencodable_reason() -> Column:
    """Return the reason the row's `status` cannot be serialized, or null if it can."""
    has_valid_code = F.col("status.http_code").between(0, MAX_HTTP_CODE)
    has_error = F.col("status.error").isNotNull()
    return (
        F.when(
            has_kind(SUCCESS)
            | (has_kind(HTTP_ERROR) & has_valid_code)
            | (has_kind(FETCH_ERROR) & has_error),
            None,
        )
        .when(has_kind(HTTP_ERROR), "bad_http_code")
        .when(has_kind(FETCH_ERROR), "no_error_text")
        .otherwise("unknown_kind")
    )


def result_payload(*extra_fields: str) -> Column:
    """Serialize the row's crawl result as compact JSON."""
    status = (
        F.when(
            has_kind(HTTP_ERROR),
            F.to_variant_object(F.struct(F.col("status.http_code").alias(HTTP_ERROR))),
        )
        .when(
            has_kind(FETCH_ERROR),
            F.to_variant_object(F.struct(F.col("status.error").alias(FETCH_ERROR))),
        )
        .otherwise(F.col("status.kind").cast("variant"))
    )
    links = F.array_compact("discovered_urls").alias("discovered_urls")
    fields = F.struct(
        "source_url", status.alias("status"), "content", links, *extra_fields
    )
    return let(F.to_json(fields, {"ignoreNullFields": "false"}), _lower_case_escapes)


def _lower_case_escapes(text: Column) -> Column:
    # Mask escaped backslashes so they are not read as the start of an escape. Raw NUL never occurs in JSON.
    normalized = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    for code in _CONTROL_CODES_WITH_HEX_LETTERS:
        normalized = F.replace(
            normalized, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}")
        )
    return F.when(
        text.contains("\\u00"), F.replace(normalized, F.lit("\0"), F.lit("\\\\"))
    ).otherwise(text)


def decode_result_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into crawl result columns, which are all null for a malformed message.

    No type coercion is applied: fields are read as variants and accepted only if they have the exact JSON type.
    """
    text = _payload_text()
    # Spark stops parsing after the first JSON value. To detect trailing data, wrap the payload in an array followed
    # by a sentinel. The sentinel is the payload's own hash, so the payload cannot forge it.
    sentinel = F.xxhash64(text).cast("string")
    framed_json = F.concat(
        F.lit('{"items":['),
        _replace_lone_surrogates(text),
        F.lit(',{"source_url":"'),
        sentinel,
        F.lit('"}]}'),
    )
    parsed_df = evaluate_once(
        messages_df,
        "_json",
        F.from_json(framed_json, _FRAMED_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    body = F.get("_json.items", 0)
    is_single_object = (
        F.col("_json.broken").isNull()
        & body.isNotNull()
        & F.get("_json.items", 1)["source_url"].try_cast("string").eqNullSafe(sentinel)
    )
    typed_df = evaluate_once(parsed_df, "_result", _cast_result_fields(body))
    has_content = body["content"].isNotNull() & ~F.is_variant_null(body["content"])
    reason = (
        _payload_error_reason()
        .when(~is_single_object, "not_one_json_object")
        .when(F.col("_result.source_url").isNull(), "bad_source_url")
        .when(F.col("_result.status").isNull(), "bad_status")
        .when(has_content & F.col("_result.content").isNull(), "bad_content")
        .when(F.col("_result.discovered_urls").isNull(), "bad_discovered_urls")
        .when(F.exists("_result.discovered_urls", F.isnull), "bad_discovered_urls")
        .when(_has_duplicate_field(text), "repeated_field")
        .when(_has_lone_surrogate(text), "lone_surrogate")
    )
    fields = {
        name: F.when(F.col("reason").isNull(), F.col("_result")[name])
        for name in RESULT_FIELDS
    }
    return (
        evaluate_once(typed_df, "reason", reason)
        .withColumns(fields)
        .drop("_json", "_result")
    )


def with_pointer_fields(decoded_df: DataFrame) -> DataFrame:
    """Add `POINTER_FIELDS` to decoded result messages. They are null for results with no content store pointer."""
    fields = F.from_json(
        _payload_text(),
        ", ".join(f"{name} string" for name in POINTER_FIELDS),
        _STRICT_JSON_OPTIONS,
    )
    pointer = F.when(F.col("reason").isNull() & F.col("content").isNull(), fields)
    return decoded_df.withColumn("_pointer", pointer).select(
        *decoded_df.columns, "_pointer.*"
    )


def _has_duplicate_field(text: Column) -> Column:
    known_keys = F.filter(
        F.json_object_keys(text), lambda key: key.isin(*RESULT_FIELDS)
    )
    return let(known_keys, lambda keys: keys != F.array_distinct(keys))


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogate escapes with U+FFFD. Spark reads them as `?` and fails on them in variant keys."""
    return F.when(
        text.contains("\\u"), F.regexp_replace(text, _LONE_SURROGATE, r"$1\\ufffd")
    ).otherwise(text)


def _has_lone_surrogate(text: Column) -> Column:
    """Return whether any of `RESULT_FIELDS` contains a lone surrogate escape. Other fields are ignored."""
    sanitized = _replace_lone_surrogates(text)
    fields, sanitized_fields = (
        F.from_json(json_text, _STRING_FIELDS_SCHEMA, _STRICT_JSON_OPTIONS)
        for json_text in (text, sanitized)
    )
    return (sanitized != text) & (fields != sanitized_fields)


def _cast_result_fields(body: Column) -> Column:
    """Cast a message's variant fields to a crawl result struct. Fields or elements of the wrong type become null.

    Strings are the only JSON values that can be cast to binary. Unlike inferring a value's schema or casting it to
    string, that cast does not recurse, so deeply nested input cannot cause a stack overflow on an executor.
    """

    def cast_strings(value: Column, type_template: str = "{}") -> Column:
        return value.try_cast(type_template.format("binary")).cast(
            type_template.format("string")
        )

    status = body["status"]
    status_map = cast_strings(status, "map<string, {}>")
    http_code = F.try_variant_get(status, f"$.{HTTP_ERROR}", "int")
    has_single_key = F.size(status_map) == 1
    error = status_map[FETCH_ERROR]
    status_schema = F.when(
        has_single_key & http_code.between(0, MAX_HTTP_CODE),
        F.schema_of_variant(status),
    )
    return F.struct(
        cast_strings(body["source_url"]).alias("source_url"),
        F.when(cast_strings(status) == SUCCESS, make_status(SUCCESS))
        .when(
            status_schema == f"OBJECT<{HTTP_ERROR}: BIGINT>",
            make_status(HTTP_ERROR, http_code=http_code),
        )
        .when(has_single_key & error.isNotNull(), make_status(FETCH_ERROR, error=error))
        .alias("status"),
        cast_strings(body["content"]).alias("content"),
        cast_strings(body["discovered_urls"], "array<{}>").alias("discovered_urls"),
    )
