"""Default parameters for crawling, ranking and search."""

# User-agent token that identifies this crawler in robots.txt files.
USER_AGENT = "tarnbot"
# Seconds between requests to a host that declares no crawl delay.
DEFAULT_DELAY_S = 1.0
# Limits per crawl round: maximum URLs per host, and maximum percentage of the whole frontier.
MAX_URLS_PER_HOST = 20
BUDGET_PERCENT = 10
# Failed robots.txt requests are retried with exponential backoff: initial delay in seconds, and maximum attempts.
INITIAL_RETRY_BACKOFF_S = 60
MAX_ROBOTS_REQUESTS = 6
# Seconds to retain a body in the content store after a later fetch supersedes it, so lagging readers can still read it.
BODY_GRACE_S = 7 * 24 * 3600

# PageRank: damping factor (probability of following a link instead of restarting) and number of iterations.
DAMPING = 0.85
PAGERANK_ITERATIONS = 10

# BM25: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Search: results per query, candidate pool size for reranking, and the weight of relevance in the blended score.
NUM_RESULTS = 10
NUM_CANDIDATES = 100
RELEVANCE_WEIGHT = 0.7
