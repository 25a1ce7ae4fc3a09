"""Build training sequences from raw documents: filter toxicity, deduplicate, redact PII, mix sources and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output>

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages except the last return the columns of `docs`, including any extra columns. Every stage
accepts an empty DataFrame and processes texts of any length without truncation.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.llm import mixing, near_duplicates, packing, pii
from trawline.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, all_labels
from trawline.llm.tokens import read_vocabulary
from trawline.llm.toxicity import ToxicityModel
from trawline.plans.compute import spread
from trawline.plans.staging import compute_and_stage
from trawline.queries.workspace import Workspace
from trawline.session import build_session, configure
from trawline.sources.tables import publish


def _repartition_docs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return spread(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic. No labels are held out.

    Null and empty texts have no neighbours and get the lowest score. Each text maps to one vector regardless of length,
    and duplicate rows are kept or dropped together. If the `labels` table has no toxic example, all rows are kept.
    """
    docs = _repartition_docs(spark, docs)
    return ToxicityModel.fit(docs, all_labels(spark, sf_dir)).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near duplicates (Jaccard >= 0.8 on five-word shingles).

    Texts with no words and rows with a null id never match and are always kept. Rows that share an id are kept or
    dropped together. Very long texts are compared on all of their shingles.
    """
    return near_duplicates.drop_near_duplicates(_repartition_docs(spark, docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. All rows are kept, and null texts remain null.

    The patterns run in linear time, so very long texts are scanned in full.
    """
    redacted_df = _repartition_docs(spark, docs).withColumn("text", pii.redact("text"))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, preserving the total word count. Each row appears 0 to 3 times.

    The null source sorts last. Rows with the same id and source are sampled the same number of times. A very long text
    is either included in full or omitted.
    """
    return mixing.plan_mixture(
        _repartition_docs(spark, docs), mixing.cyclic_weights(SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2048 tokens.

    A null or empty text contributes only the end-of-document token. A very long text fills complete sequences first,
    and its remainder is packed like any other text.
    """
    return packing.pack(
        _repartition_docs(spark, docs), read_vocabulary(), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written to the checkpoint directory and read back."""
    docs = Workspace(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = compute_and_stage(spark, partial(stage, spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the sequences are published")
    options = parser.parse_args()
    publish(run(build_session("corpus pipeline"), options.data_dir), options.output)
