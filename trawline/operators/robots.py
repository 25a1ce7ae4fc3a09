"""Parse and apply robots.txt (RFC 9309) access rules and crawl delays for each host."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import DAY, timestamp_literal, micros_between
from trawline.functions.status import TOO_MANY_REQUESTS
from trawline.functions.urls import is_web_url, request_target, url_host
from trawline.plans.compute import evaluate_once
from trawline.plans.joins import disable_broadcast
from trawline.plans.staging import stage
from trawline.settings import USER_AGENT, DEFAULT_DELAY_S

# These patterns assume that comments have been stripped and every line ends in a line feed.
_MULTILINE_PREFIX = "(?imd)^"
_AGENT_FIELD = r"[ \t]*+user-agent[ \t]*+:[ \t]*+"
_RULE_FIELD = r"[ \t]*+(?:dis)?allow[ \t]*+:"
_GROUP_PATTERN = rf"{_MULTILINE_PREFIX}(?={_AGENT_FIELD})(?:(?!{_RULE_FIELD}).*+\n)*+(?:(?!{_AGENT_FIELD}).*+\n)*+"

# How long a cached file stays valid, and the fallback policy for a host whose file is unreachable.
ROBOTS_CACHE_TTL = DAY
DISALLOW_ALL = "User-agent: *\nDisallow: /\n"
UNREACHABLE = "unreachable"

# Up to this many rules, a linear scan is faster than the staging and shuffles of a prefix join.
MAX_SCANNED_RULES = 1000

# End-of-URL sentinel for patterns and request targets, neither of which can contain this character.
_END_MARKER = "\n"


def _extract_field_values(lines: str, field: str, value_pattern: str) -> Column:
    return F.regexp_extract_all(
        lines,
        F.lit(
            rf"{_MULTILINE_PREFIX}[ \t]*+{field}[ \t]*+:[ \t]*+({value_pattern})[ \t]*+$"
        ),
        1,
    )


def _filter_groups_by_agent(agent: str) -> Column:
    return F.filter(
        "_groups",
        lambda group: group.rlike(
            rf"{_MULTILINE_PREFIX}{_AGENT_FIELD}{re.escape(agent)}[ \t]*+$"
        ),
    )


def _rules(field: str) -> Column:
    """Parse the `field` rules into structs that sort by precedence: longest first, then Allow, then byte order."""

    def compile_rule(pattern: Column) -> Column:
        segments = F.split(F.regexp_replace(pattern, r"\$\z", _END_MARKER), r"\*")
        return F.struct(
            (-F.octet_length(pattern)).alias("shortness"),
            F.lit(field == "disallow").alias("deny"),
            pattern.alias("pattern"),
            segments[0].alias("prefix"),
            F.filter(segments, lambda segment, i: (i > 0) & (segment != "")).alias(
                "pieces"
            ),
        )

    return F.transform(
        F.array_distinct(_extract_field_values("_lines", field, r".*[^ \t\n]")),
        compile_rule,
    )


def parse_host_policies(
    robots_files: DataFrame, agent: str = USER_AGENT, site: str = "host"
) -> DataFrame:
    """Return one row per file: which groups `matched`, their `rules`, `delay_s` and whether it was `declared`.

    Groups that name the agent override those for `*`. Each file is parsed within its own row, without a shuffle.
    `site` is the column that identifies the site a file belongs to.
    """
    body = F.concat(F.coalesce("body", F.lit("")), F.lit("\n"))
    lines = F.replace(
        F.regexp_replace(body, r"\A\x{feff}|#[^\r\n]*+", ""), F.lit("\r"), F.lit("\n")
    )
    named = F.col("_named")
    wildcard = F.col("_wildcard")
    matched = (
        F.when(F.size(named) > 0, "named")
        .when(F.size(wildcard) > 0, "wildcard")
        .otherwise("none")
    )
    delay = F.array_max(
        _extract_field_values("_lines", "crawl-delay", r"[0-9]++(?:\.[0-9]++)?").cast(
            "array<double>"
        )
    )
    return (
        robots_files.withColumn(
            "_groups", F.regexp_extract_all(lines, F.lit(_GROUP_PATTERN), 0)
        )
        .withColumns(
            {
                "_named": _filter_groups_by_agent(agent),
                "_wildcard": _filter_groups_by_agent("*"),
            }
        )
        .withColumn(
            "_lines",
            F.array_join(F.when(F.size(named) > 0, named).otherwise(wildcard), ""),
        )
        .select(
            site,
            matched.alias("matched"),
            delay.isNotNull().alias("declared"),
            F.coalesce(delay, F.lit(DEFAULT_DELAY_S)).alias("delay_s"),
            F.sort_array(F.concat(_rules("allow"), _rules("disallow"))).alias("rules"),
        )
    )


def explode_rules(policies: DataFrame) -> DataFrame:
    """Return one row per host and distinct rule."""
    rules = policies.select("host", F.inline_outer("rules")).where(
        F.col("pattern").isNotNull()
    )
    return rules.select("host", (~F.col("deny")).alias("allow"), "pattern")


def with_crawl_delay(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the `delay_s` of each row's `host`."""
    return rows.join(policies.select("host", "delay_s"), "host", "left").fillna(
        {"delay_s": DEFAULT_DELAY_S}
    )


def with_robots_verdict(
    rows: DataFrame,
    policies: DataFrame,
    url: str = "url",
    site: str = "host",
    repeated: bool = False,
) -> DataFrame:
    """Add whether the canonical `url` is `allowed` by its `site`, the deciding `pattern`, and the site's `delay_s`.

    Small rule sets are joined as one array per site and scanned for each URL. Large ones are joined on each rule's
    literal prefix instead. A null (unparseable) URL is not allowed. Set `repeated` when calling this for every batch,
    so that the policies are not broadcast.
    """
    has_many_rules = F.size("rules") > MAX_SCANNED_RULES
    prefix_lengths = F.when(
        has_many_rules, F.array_distinct(F.transform("rules.prefix", F.length))
    ).alias("_lengths")
    sites = policies.select(
        site,
        "delay_s",
        F.when(~has_many_rules, F.col("rules")).alias("_rules"),
        prefix_lengths,
    )
    target = F.concat(request_target(F.col(url)), F.lit(_END_MARKER))
    with_target = evaluate_once(
        rows.join(disable_broadcast(sites) if repeated else sites, site, "left"),
        "_target",
        target,
    )
    with_rule = evaluate_once(
        with_target, "_rule", F.get(F.filter("_rules", _matches), 0)
    ).drop("_rules")
    if not policies.where(has_many_rules).isEmpty():
        with_rule = _join_rules_by_prefix(
            stage(with_rule), policies.where(has_many_rules), site
        )
    allowed = F.col("_target").isNotNull() & ~F.col("_rule.deny").eqNullSafe(True)
    return (
        with_rule.withColumns({"allowed": allowed, "pattern": F.col("_rule.pattern")})
        .drop("_lengths", "_target", "_rule")
        .fillna({"delay_s": DEFAULT_DELAY_S})
    )


def _matches(rule: Column) -> Column:
    """Check whether `rule` matches `_target`. Each segment's leftmost match suffices for `*`, so it never backtracks."""
    target = F.col("_target")

    def advance_past_segment(start: Column, segment: Column) -> Column:
        return F.nullif(F.position(segment, target, start), F.lit(0)) + F.length(
            segment
        )

    end = F.aggregate(
        rule["pieces"], F.length(rule["prefix"]) + 1, advance_past_segment
    )
    return target.startswith(rule["prefix"]) & end.isNotNull()


def _join_rules_by_prefix(rows: DataFrame, policies: DataFrame, site: str) -> DataFrame:
    """Fill in `_rule` for staged rows that have `_lengths`, by joining on the target's prefixes of those lengths."""
    unresolved = rows.where("_lengths IS NOT NULL").drop("_rule")
    prefix_length = F.explode(
        F.filter("_lengths", lambda length: length <= F.length("_target"))
    ).alias("_length")
    target_prefixes = (
        unresolved.select(site, "_target", "_lengths")
        .distinct()
        .select(site, "_target", prefix_length)
    )
    rules = policies.select(site, F.explode("rules").alias("_rule")).withColumn(
        "_prefix", F.col("_rule.prefix")
    )
    candidates = target_prefixes.withColumn(
        "_prefix", F.left("_target", "_length")
    ).join(rules, [site, "_prefix"])
    best_rules = (
        candidates.where(_matches(F.col("_rule")))
        .groupBy(site, "_target")
        .agg(F.min("_rule").alias("_rule"))
    )
    return rows.where("_lengths IS NULL").unionByName(
        unresolved.join(best_rules.hint("rebalance"), [site, "_target"], "left")
    )


def keep_allowed(
    rows: DataFrame, policies: DataFrame, repeated: bool = False
) -> DataFrame:
    """Return the rows whose canonical `url` may be fetched, with their host's `delay_s`."""
    return (
        with_robots_verdict(rows, policies, repeated=repeated)
        .where("allowed")
        .drop("allowed", "pattern")
    )


def build_robots_url(url: Column) -> Column:
    """Build the robots.txt URL from a canonical web URL's scheme, host and port, dropping any credentials."""
    return F.regexp_replace(
        url, r"(?s)\A([^:]*+://)(?:[^/?@]*+@)?+([^/?]*+).*", "$1$2/robots.txt"
    )


def find_hosts_to_refresh(
    pending: DataFrame, robots_files: DataFrame, now: Column
) -> DataFrame:
    """Return the hosts with `pending` URLs whose cached file is missing or expired, with the `robots_url` to fetch.

    The file applies to the whole host, so among the origins of its URLs the default port is preferred, then HTTPS.
    `robots_url` is null if none of the pending URLs is a web URL of that host.
    """
    url, host = F.col("url"), F.col("host")
    candidate_url = build_robots_url(url)
    has_port = ~candidate_url.endswith(
        F.concat(F.lit("//"), host, F.lit("/robots.txt"))
    )
    candidate = F.struct(
        has_port.alias("has_port"),
        url.startswith("http:").alias("is_plain"),
        candidate_url.alias("url"),
    )
    robots_url = F.min(F.when(is_web_url(url) & (url_host(url) == host), candidate))[
        "url"
    ]
    return (
        pending.groupBy("host")
        .agg(robots_url.alias("robots_url"), F.count("*").alias("pending_urls"))
        .join(
            robots_files.select("host", F.col("fetched_at").alias("cached_at")),
            "host",
            "left",
        )
        .where(
            F.col("cached_at").isNull()
            | (micros_between(F.col("cached_at"), now) > ROBOTS_CACHE_TTL)
        )
    )


def with_robots_outcome(responses: DataFrame, live: bool) -> DataFrame:
    """Add the `outcome` of each robots.txt request and replace its `body` with the effective rules.

    A 2xx response without an error is `fetched`. A 4xx response is `absent`, which allows everything. Anything else
    is `unreachable`, which disallows everything. So is a 429 from a `live` server, since it can be retried later.
    """
    status = F.col("http_status")
    is_fetched = status.between(200, 299) & F.col("error").isNull()
    is_absent = status.between(400, 499) & ~(
        F.lit(live) & (status == TOO_MANY_REQUESTS)
    )
    outcome = (
        F.when(is_fetched, "fetched").when(is_absent, "absent").otherwise(UNREACHABLE)
    )
    body = (
        F.when(is_fetched, F.coalesce("body", F.lit("")))
        .when(is_absent, None)
        .otherwise(DISALLOW_ALL)
    )
    return responses.withColumns({"outcome": outcome, "body": body})


def update_robots_cache(
    robots_files: DataFrame, responses: DataFrame, now: Column
) -> DataFrame:
    """Upsert `with_robots_outcome` rows, at most one per host, into the cache. Other hosts get the `outcome` `kept`.

    An unreachable host keeps its cached file. If it has none, it gets a disallow-all placeholder (`stand_in`) that is
    always expired.
    """
    outcome = F.coalesce("outcome", F.lit("kept"))
    is_refreshed = outcome.isin("fetched", "absent")
    is_placeholder = (outcome == UNREACHABLE) & F.col("fetched_at").isNull()
    return robots_files.join(
        responses.selectExpr("host", "outcome", "body AS answer"), "host", "full"
    ).select(
        "host",
        F.when(is_refreshed, now)
        .when(is_placeholder, timestamp_literal(0))
        .otherwise(F.col("fetched_at"))
        .alias("fetched_at"),
        F.when(is_refreshed | is_placeholder, F.col("answer"))
        .otherwise(F.col("body"))
        .alias("body"),
        outcome.alias("outcome"),
        is_placeholder.alias("stand_in"),
    )
