"""Crawl scheduling queries: robots rules, the seen set, prioritization and rate limiting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import SECOND, micros_to_iso
from trawline.jobs import scheduling
from trawline.operators import frontier
from trawline.operators.history import build_recrawl_plan
from trawline.operators.pages import find_unseen_content
from trawline.operators.robots import parse_host_policies, find_hosts_to_refresh
from trawline.operators.sketches import estimate_host_urls
from trawline.plans.staging import stage
from trawline.queries.workspace import Workspace
from trawline.settings import USER_AGENT
from trawline.sources.queues import URL_TOPIC, read_queue
from trawline.sources.seen_set import SeenSet
from trawline.streaming.coordinator import start_coordinator, start_deduplicator
from trawline.streaming.releaser import DelayQueue, start_releaser
from trawline.streaming.traffic import read_schedule, start_rate_limiter

_APPLICABLE_ROBOTS_LINES_CTE = rf"""
raw_lines AS (
    SELECT host, generate_subscripts(lines, 1) AS n, split_part(unnest(lines), '#', 1) AS line
    FROM (SELECT host, regexp_split_to_array(regexp_replace(body, '^\x{{feff}}', ''), '\r\n|\r|\n') AS lines
          FROM robots_files)),
fields AS (
    SELECT host, n, lower(regexp_extract(line, '^[ \t]*([A-Za-z-]+)[ \t]*:', 1)) AS field,
           regexp_extract(line, ':[ \t]*(.*?)[ \t]*$', 1) AS value
    FROM raw_lines),
openings AS (
    SELECT *, field = 'user-agent' AND 'user-agent' IS DISTINCT FROM
              lag(CASE WHEN field IN ('user-agent', 'allow', 'disallow') THEN field END IGNORE NULLS)
              OVER (PARTITION BY host ORDER BY n) AS opens
    FROM fields),
grouped AS (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY n) AS group_no FROM openings),
fitted AS (
    SELECT *, max(CASE WHEN field = 'user-agent' THEN CASE lower(value) WHEN '{USER_AGENT}' THEN 2 WHEN '*' THEN 1 END END)
              OVER (PARTITION BY host, group_no) AS fit
    FROM grouped),
binding AS (SELECT * FROM fitted QUALIFY fit = max(fit) OVER (PARTITION BY host)),
delays AS (
    SELECT host, max(fit) AS fit,
           max(try_cast(value AS DOUBLE)) FILTER (field = 'crawl-delay' AND value SIMILAR TO '[0-9]+(\.[0-9]+)?') AS s
    FROM binding GROUP BY host)
"""

_PENDING_CTE = """
pending AS (
    SELECT host, url, min(depth) AS depth, count(DISTINCT referrer) AS inlinks
    FROM crawl_state
    WHERE url NOT IN (SELECT url FROM crawl_state WHERE dispatched_at IS NOT NULL)
    GROUP BY host, url)
"""


def parse_robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's Allow and Disallow rules that apply to this crawler."""
    workspace = Workspace(spark, data_dir)
    return scheduling.compile_robots(
        spark, robots=workspace.source("robots_files"), output=workspace.output("rules")
    )


ROBOTS_RULES_SQL = f"""
WITH {_APPLICABLE_ROBOTS_LINES_CTE}
SELECT DISTINCT host, field = 'allow' AS allow, value AS pattern
FROM binding WHERE field IN ('allow', 'disallow') AND value != ''
"""


def robots_crawl_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl delay that applies to this crawler for each host."""
    return parse_host_policies(Workspace(spark, data_dir).read("robots_files")).drop(
        "rules"
    )


CRAWL_DELAYS_SQL = f"""
WITH {_APPLICABLE_ROBOTS_LINES_CTE}
SELECT host, CASE fit WHEN 2 THEN 'named' WHEN 1 THEN 'wildcard' ELSE 'none' END AS matched,
       s IS NOT NULL AS declared, coalesce(s, 1) AS delay_s
FROM robots_files LEFT JOIN delays USING (host)
"""


def apply_robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each known URL is allowed, and the robots pattern that determines the result."""
    workspace = Workspace(spark, data_dir)
    known_urls = workspace.read("crawl_state").select("host", "url").distinct()
    return frontier.check_urls_against_robots(
        known_urls, parse_host_policies(workspace.read("robots_files"))
    ).drop("delay_s")


def robots_refresh_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts with pending URLs whose robots.txt is missing or over a day old as of the latest `found_at`."""
    workspace = Workspace(spark, data_dir)
    crawl_state = workspace.read("crawl_state")
    now = crawl_state.agg(F.max("found_at")).scalar()
    return find_hosts_to_refresh(
        frontier.pending_urls(crawl_state), workspace.read("robots_files"), now
    )


ROBOTS_TO_REFRESH_SQL = rf"""
WITH {_PENDING_CTE},
origins AS (
    SELECT host,
           regexp_extract(url, '^(https?)://(?:[^/?@]*@)?(\[[^\]]*\]|[^/?:]+)([^/?]*)', ['scheme', 'name', 'port']) AS o
    FROM pending)
SELECT host, first(o.scheme || '://' || host || o.port ORDER BY o.port != '', o.scheme DESC, o.port)
             FILTER (o.name = host AND host != '') || '/robots.txt' AS robots_url,
       count(*) AS pending_urls, fetched_at AS cached_at
FROM origins LEFT JOIN robots_files USING (host)
WHERE fetched_at IS NULL OR epoch_us(fetched_at) < (SELECT max(epoch_us(found_at)) FROM crawl_state) - 86400e6
GROUP BY host, fetched_at
"""


def _max_timestamp_micros(df: DataFrame, timestamp_col: str) -> int:
    return df.agg(F.max(F.unix_micros(timestamp_col))).first()[0] or 0


def refresh_robots_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cache for the hosts in `robots_refresh_list`, and count denied pending URLs before and after."""
    workspace = Workspace(spark, data_dir)
    robots_files = scheduling.refresh_robots(
        spark,
        crawl_state=workspace.source("crawl_state"),
        robots=workspace.source("robots_files"),
        archive=workspace.source("robots_responses"),
        output=workspace.output("robots"),
        now=micros_to_iso(
            _max_timestamp_micros(workspace.read("crawl_state"), "found_at")
        ),
    )
    pending = stage(frontier.pending_urls(workspace.read("crawl_state")))
    policies = stage(parse_host_policies(robots_files))

    def count_denied(rules: DataFrame, count_col: str) -> DataFrame:
        return (
            frontier.check_urls_against_robots(pending, rules)
            .where("NOT allowed")
            .groupBy("host")
            .agg(F.count("*").alias(count_col))
        )

    cached_cols = [
        F.when(~F.col("stand_in"), F.col(name)).alias(name)
        for name in ("fetched_at", "body")
    ]
    return (
        robots_files.select("host", "outcome", *cached_cols)
        .join(policies.select("host", "delay_s"), "host")
        .join(
            count_denied(
                parse_host_policies(workspace.read("robots_files")), "denied_before"
            ),
            "host",
            "left",
        )
        .join(count_denied(policies, "denied_after"), "host", "left")
        .fillna(0)
    )


def filter_unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web URLs linked from fetched pages that have never been dispatched."""
    workspace = Workspace(spark, data_dir)
    return frontier.find_unseen_urls(
        workspace.read("crawl_results"),
        frontier.get_seen_urls(workspace.read("crawl_state")),
    )


def filter_unseen_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches by page body, excluding bodies already in the page table under any URL."""
    workspace = Workspace(spark, data_dir)
    return find_unseen_content(
        workspace.read("crawl_results"), workspace.read("crawled_pages")
    )


UNSEEN_CONTENT_SQL = """
SELECT sha256(content) AS content_sha256,
       first(result_id ORDER BY fetched_at, result_id) AS result_id,
       first(source_url ORDER BY fetched_at, result_id) AS source_url,
       count(DISTINCT result_id) AS n_fetches, count(DISTINCT source_url) AS n_urls
FROM crawl_results ANTI JOIN crawled_pages USING (content)
WHERE status.kind = 'Success' AND content IS NOT NULL
GROUP BY content
"""


def update_seen_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the queued URLs into the seen set and return the updated set."""
    workspace = Workspace(spark, data_dir)
    seen = scheduling.merge_seen(
        spark,
        crawl_state=workspace.source("crawl_state"),
        queue=workspace.source("url_messages"),
        seen=workspace.output("seen"),
    )
    return seen.select(
        "url", F.col("dispatched_at").alias("first_dispatched_at"), "is_new"
    )


def prioritize_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of pending URLs, ordered breadth-first and then by inlink count."""
    return frontier.prioritize_urls(
        frontier.pending_urls(Workspace(spark, data_dir).read("crawl_state"))
    )


FRONTIER_PRIORITIES_SQL = f"""
WITH {_PENDING_CTE}
SELECT *, row_number() OVER (ORDER BY depth NULLS LAST, inlinks DESC, url, host) AS priority
FROM pending QUALIFY priority <= ceil(count(*) OVER () / 10)
"""


def rate_limit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a fetch for each pending URL, respecting its host's crawl delay."""
    workspace = Workspace(spark, data_dir)
    pending = frontier.pending_urls(workspace.read("crawl_state"))
    return frontier.build_host_schedule(
        pending, parse_host_policies(workspace.read("robots_files"))
    )


HOST_SCHEDULE_SQL = f"""
WITH {_APPLICABLE_ROBOTS_LINES_CTE}, {_PENDING_CTE}
SELECT host, url, row_number() OVER (PARTITION BY host ORDER BY depth NULLS LAST, inlinks DESC, url) AS slot,
       coalesce(s, 1) AS delay_s, (slot - 1) * delay_s AS offset_s
FROM pending LEFT JOIN delays USING (host)
"""


def dispatch_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch one round of unseen, allowed URLs within the per-host cap and crawl budget, and return its schedule."""
    workspace = Workspace(spark, data_dir)
    dispatched = scheduling.dispatch_next(
        spark,
        crawl_state=workspace.source("crawl_state"),
        robots=workspace.source("robots_files"),
        queue=workspace.output(URL_TOPIC.name),
        label="round-1",
        **workspace.outputs("seen", "frontier", "denied"),
    )
    return dispatched.select(
        "host",
        "url",
        F.col("slot").cast("int"),
        frontier.slot_offset().alias("offset_s"),
    )


def coordinator_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coordinator on the result queue and return the dispatched URLs with their scheduled fetch times."""
    workspace = Workspace(spark, data_dir)
    start_coordinator(
        spark,
        queue=workspace.source("result_messages"),
        crawl_state=workspace.source("crawl_state"),
        robots=workspace.source("robots_files"),
        output=workspace.output(URL_TOPIC.name),
        **workspace.outputs("seen", "quarantine", "progress"),
    ).awaitTermination()
    scheduled = (
        SeenSet(spark, workspace.output("seen")).scan().where("not_before IS NOT NULL")
    )
    return scheduled.select("url", "host", "delay_s", "not_before")


def release_due_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the releaser up to the latest `scheduled_at` (rounded up to a second); return released and waiting URLs."""
    workspace = Workspace(spark, data_dir)
    end_micros = (
        (
            _max_timestamp_micros(workspace.read("scheduled_urls"), "scheduled_at")
            + SECOND
            - 1
        )
        // SECOND
        * SECOND
    )
    paths = {
        "schedule": workspace.source("scheduled_urls"),
        "output": workspace.output(URL_TOPIC.name),
    }
    start_releaser(
        spark,
        **paths,
        **workspace.outputs("state", "progress"),
        clock=micros_to_iso(end_micros),
    ).awaitTermination()
    return DelayQueue(spark, workspace.output("state")).entries()


def stream_first_seen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the URL queue by normalized URL and return the emitted messages."""
    workspace = Workspace(spark, data_dir)
    paths = {
        "output": workspace.output(URL_TOPIC.name),
        "progress": workspace.output("progress"),
    }
    start_deduplicator(
        spark, queue=workspace.source("url_messages"), **paths
    ).awaitTermination()
    return read_queue(spark, paths["output"]).selectExpr(
        "string(payload) AS url", "string(msg_key) AS host", "msg_id"
    )


def stream_host_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued URL's release time and wait time under its host's crawl delay."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "queue": workspace.source("url_messages"),
        "robots": workspace.source("robots_files"),
    }
    start_rate_limiter(
        spark, **sources, **workspace.outputs("schedule", "progress")
    ).awaitTermination()
    return read_schedule(spark, workspace.output("schedule")).drop("sent_at")


def recrawl_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next recrawl time, based on how often its content has changed."""
    return build_recrawl_plan(Workspace(spark, data_dir).read("crawl_results"))


RECRAWL_PLAN_SQL = """
WITH visits AS (
    SELECT source_url, fetched_at,
           content != lag(content) OVER (PARTITION BY source_url ORDER BY fetched_at, result_id) AS changed
    FROM (SELECT DISTINCT * FROM crawl_results WHERE status.kind = 'Success' AND content IS NOT NULL)),
histories AS (
    SELECT source_url, count(*) AS fetches, count(*) FILTER (changed) AS changes, max(fetched_at) AS last_fetched_at,
           epoch_us(max(fetched_at)) - epoch_us(min(fetched_at)) AS span
    FROM visits GROUP BY source_url)
SELECT * EXCLUDE (span),
       CASE changes WHEN 0 THEN 2592000 ELSE least(greatest(span // changes // 1000000, 3600), 2592000) END
           AS interval_s,
       last_fetched_at + to_seconds(interval_s) AS due_at
FROM histories
"""


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist a Bloom filter of the seen set, then probe it with every known URL."""
    workspace = Workspace(spark, data_dir)
    scheduling.build_seen_filter(
        spark,
        crawl_state=workspace.source("crawl_state"),
        output=workspace.output("filter"),
    )
    return scheduling.probe_seen_filter(
        workspace.read("crawl_state").select("url").distinct(),
        workspace.output("filter"),
    )


def approx_host_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URL count per host from persisted daily sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = scheduling.sketch_hosts(
        spark,
        crawl_state=workspace.source("crawl_state"),
        output=workspace.output("sketches"),
    )
    return estimate_host_urls(sketches)
