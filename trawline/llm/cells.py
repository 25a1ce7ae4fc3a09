"""An equi-join that prepares the build side once per join key and then streams the query rows against it."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.llm.texts import changes, lengths_to_offsets
from trawline.session import get_shuffle_partitions

CellQueryHandler = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def cogroup_by_cell(
    build_df: DataFrame,
    query_df: DataFrame,
    build_handler: Callable[[pa.Table], CellQueryHandler],
    schema: str,
) -> DataFrame:
    """Run query rows through a handler created from the build rows with the same `cell`.

    Only the build rows of a cell must fit in memory; query rows are streamed.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                changes(np.asarray(batch["cell"]), np.asarray(batch["asks"]))
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_cell = handler = None
        for (cell, is_query), group in groupby(
            split_by_key(batches),
            lambda b: (b["cell"][0].as_py(), b["asks"][0].as_py()),
        ):
            if not is_query:
                current_cell, handler = cell, build_handler(
                    pa.Table.from_batches(group).combine_chunks()
                )
            elif cell == current_cell:
                yield from (result for batch in group for result in handler(batch))

    combined = build_df.withColumn("asks", F.lit(False)).unionByName(
        query_df.withColumn("asks", F.lit(True)), True
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(build_df.sparkSession), "cell"
    ).sortWithinPartitions("cell", "asks")
    return partitioned.mapInArrow(join_partition, schema)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose items all start in the same `limit`-wide range of cumulative cost."""
    starts = np.flatnonzero(changes(lengths_to_offsets(costs)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))
