"""Small corpora for testing the training-data operators. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.rows import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "label",
    "weight",
    "range",
    "seat",
    "identity",
    "summary",
    "rank",
    "key",
    "tile",
    "_salt",
)


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_table_rows(table: str, dataset: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(dataset)}/{table}.parquet").to_pylist()


def make_docs_df(spark, texts):
    """Create a documents DataFrame with ids starting at 0 and extra columns that conflict with internal names."""
    return with_conflicting_columns(make_df(spark, enumerate(texts), DOCS_SCHEMA))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def random_text(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
