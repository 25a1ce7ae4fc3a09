"""Predefined queries that run the training-data operators over the full tables in a data directory.

Each takes `(spark, data_dir)`. The directory holds `documents`, `labels` and `embeddings` as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.llm import clustering, mixing, packing, pii, sharding
from trawline.llm.bpe import Codec
from trawline.llm.collocations import best_collocations, mine_collocations
from trawline.llm.examples import in_fold
from trawline.llm.language import LanguageModel
from trawline.llm.near_duplicates import duplicate_components
from trawline.llm.neighbours import nearest_neighbours
from trawline.llm.parity import SimilarityRule
from trawline.llm.quality import QualityModel
from trawline.llm.tokens import read_vocabulary
from trawline.llm.toxicity import THRESHOLD, ToxicityModel
from trawline.plans.compute import evaluate_once, spread
from trawline.plans.staging import stage
from trawline.queries.workspace import Workspace
from trawline.sources.tables import read_table

END_OF_DOCUMENT_ID = 1
SHARDS = 24
QUERY_SPACING = 50
NUM_NEIGHBOURS = 5
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
STRICT_SIMILARITY = SimilarityRule(shingle_words=4, threshold=0.85)
# (held-out fold, number of folds) for each model.
TOXICITY_FOLD = 2, 4
QUALITY_FOLD = LANGUAGE_FOLD = 0, 5
EMBEDDING_DIMENSIONS = 64
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 8, 10, 3
COLLOCATIONS_PER_LANGUAGE = 2000
WORD_VOCABULARY = "word_bpe_49k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Workspace(spark, data_dir).read("documents"))


def all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full `labels` table."""
    return read_table(spark, Workspace(spark, data_dir).source("labels"))


def training_labels(
    spark: SparkSession, data_dir: str, held_out: tuple[int, int]
) -> DataFrame:
    """Return the labels outside the held-out fold."""
    return all_labels(spark, data_dir).where(~in_fold(*held_out))


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token ID checksum."""
    chunks = packing.tokenize_and_chunk(
        _read_documents(spark, data_dir), read_vocabulary(), END_OF_DOCUMENT_ID
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(stage(checksummed))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards and return each document's position and text checksum.

    The sharding strategy (`law`) is `bytes`. Its assignments are not stable as shards are added, so `grown_shard` is null.
    """
    metrics = {
        "size": sharding.record_size(),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    }
    sharded = sharding.assign_shards(
        Workspace(spark, data_dir).read("documents").withColumns(metrics), SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", *metrics, strategy, "shard", "slot", grown_shard)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose ID is divisible by 50, excluding itself."""
    location = Workspace(spark, data_dir).source("embeddings")
    queries = read_table(spark, location).where(F.col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(read_table(spark, location), queries, NUM_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and labelled examples that explain it."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir, TOXICITY_FOLD))
    scored = docs.select("doc_id", model.assess().alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    held_out = in_fold(*TOXICITY_FOLD).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", _prediction_column(THRESHOLD), "terms", "evidence"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mixture with source weights cycling 1, 2, 3."""
    return mixing.plan_mixture(
        _read_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = _read_documents(spark, data_dir)
    model = QualityModel.fit(docs, training_labels(spark, data_dir, QUALITY_FOLD))
    scored = docs.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), model.score().alias("score")
    )
    return scored.select("*", _prediction_column(QUALITY_THRESHOLD))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.85 on four-word shingles."""
    return duplicate_components(_read_documents(spark, data_dir), STRICT_SIMILARITY)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as `rejected`."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_FOLD)
    prediction = LanguageModel.fit(docs.where(~held_out)).identify()
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select("*", "guess.*")
    rejected = "language != closest AS rejected"
    return predicted.selectExpr(
        "doc_id", "held_out", "closest AS lang_pred", "score", "margin", rejected
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the high-confidence kinds."""
    certain_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    with_spans = evaluate_once(
        _read_documents(spark, data_dir), "found", pii.find_spans("text")
    )
    counts = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in certain_kinds
    ]
    digest = F.sha2(format_spans(filter_spans(*certain_kinds)), 256)
    return with_spans.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, ten iterations) and return each embedding's cluster assignment and centroid digest."""
    embeddings = read_table(spark, Workspace(spark, data_dir).source("embeddings"))
    points = clustering.quantize_embeddings(embeddings, EMBEDDING_DIMENSIONS)
    centroids = clustering.fit_centroids(points, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    assigned = clustering.assign_clusters(points, centroids)
    return assigned.withColumn("centroid_sha256", clustering.centroid_digest(centroids))


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM split
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10 AND len(words) > 1
), cuts AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), held AS (
    SELECT lang, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase, a AS longer
    FROM candidates WHERE len(words) = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM held WHERE held.lang = cuts.lang AND held.phrase = cuts.phrase AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the total word count.
    """
    ranked = best_collocations(
        mine_collocations(_read_documents(spark, data_dir)), COLLOCATIONS_PER_LANGUAGE
    )
    counts = "count AS a", "left_count AS l", "right_count AS r", "total_words AS n"
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "phrase", *counts, "score")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under the word vocabulary, with digests of its token IDs and decoded text."""
    codec = Codec.of(read_vocabulary(name=WORD_VOCABULARY))
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
