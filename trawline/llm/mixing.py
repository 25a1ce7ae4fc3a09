"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's cumulative
word count divided by the source's weight. Sorting all documents by finish time interleaves the sources in proportion to
their weights from the first document on, so the order can be truncated at any budget. A source that reaches the epoch
limit stops contributing, which redistributes its remaining share among the other sources by weight.

Running totals are computed over range partitions, so neither a skewed source nor the global sort ends up in a single
task. Sources are kept in DataFrames, so there is no limit on their number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.plans.joins import salted_join
from trawline.plans.ordering import OrderedGroups, running_row_number, running_sum
from trawline.plans.staging import stage, stage_counted, compute_and_stage

MAX_PASSES = 3

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace (space and U+0009 to U+000D). Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up each source by name, using `default` for unlisted sources."""
    lookup = F.create_map(
        *[
            F.lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(lookup[F.col("source")], F.lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = (
            OrderedGroups.of(sources, [], [F.asc_nulls_last("source")])
            .scan(number=running_row_number())
            .rows
        )
        weights = F.array(*[F.lit(float(weight)) for weight in cycle])
        return numbered.withColumn(
            "weight", weights[(F.col("number") - 1) % len(cycle)]
        ).drop("number")

    return assign_weights


def _null_safe_join_key() -> Column:
    """Return a null-safe join key on `doc_id` and `source`."""
    return F.struct("doc_id", "source").alias("identity")


def _queue() -> Column:
    """Return a null-safe join key on `source`."""
    return F.struct("source").alias("queue")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    `sizes` has the `doc_id`, `source` and `size` of every input row. `sources` has one row per `source`, with its
    `documents`, `source_size`, `weight` and `target`. `schedule` has one row for each time a document is sampled, with
    its `doc_id`, `source`, 0-based `epoch` and 1-based `mix_position`.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    most_documents: int

    def apply(self, docs: DataFrame, position_column: str | None = None) -> DataFrame:
        """Return each row of `docs` once per time it is sampled, optionally with its position in the mixture."""
        positions = self.schedule.select(_null_safe_join_key(), "mix_position")
        sampled = docs.select(_null_safe_join_key(), F.struct("*").alias("row")).join(
            positions, "identity"
        )
        if position_column:
            sampled = sampled.withColumn(
                "row", F.col("row").withField(position_column, F.col("mix_position"))
            )
        return sampled.select("row.*")

    def report(self) -> DataFrame:
        """Return sampling statistics for every input row.

        The columns are `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words sampled) and `source`.
        """
        repeats = self.schedule.groupBy(_null_safe_join_key()).agg(
            F.count("*").alias("repeats")
        )
        doc_stats = self.sizes.select("*", _null_safe_join_key(), _queue()).join(
            repeats, "identity", "left"
        )
        targets = self.sources.select(_queue(), "documents", "source_size", "target")
        joined = salted_join(
            doc_stats, targets, "queue", "documents", self.most_documents, "doc_id"
        )
        sampled_words = F.col("size") * F.coalesce("repeats", F.lit(0))
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_passes: int = MAX_PASSES,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `budget_share` times the size of `docs`, sampling each document at most `max_passes` times.

    `size` defaults to the word count; null and negative sizes count as 0. Documents are never split, so a source can
    miss its target by about one document. A null source is treated like any other, and sources without a positive
    weight are excluded. Documents of size 0 are scheduled normally but use no budget. Rows with the same `doc_id` and
    `source` are sampled together. Ties in finish time are broken by source and then by the shuffled order.
    """
    doc_size = F.greatest(word_count() if size is None else size, F.lit(0)).cast(
        "bigint"
    )
    sizes = stage(docs.select("doc_id", "source", doc_size.alias("size")))
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weighted = weighting(totals).withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    sources = stage_counted(
        weighted,
        total=F.sum("source_size"),
        weight=F.sum("weight"),
        most=F.max("documents"),
    )
    total_size, total_weight, max_docs = (
        sources.measures[name] or 0 for name in ("total", "weight", "most")
    )

    active_sources = sources.rows.where("weight > 0")
    level = _water_filling_level(
        active_sources, budget_share * total_size, total_weight, max_passes
    )
    target = F.least(F.col("weight") * level, F.col("source_size") * float(max_passes))

    def build_schedule() -> DataFrame:
        weights = active_sources.select(_queue(), "weight", "documents")
        queued = salted_join(
            _build_source_queues(sizes, max_passes, seed),
            weights,
            "queue",
            "documents",
            max_docs,
            "draw",
        )
        return _select_within_budget(queued, budget_share * total_size)

    staged = compute_and_stage(docs.sparkSession, build_schedule)
    return Mixture(
        sizes, sources.rows.withColumn("target", target), staged.rows, max_docs
    )


def _water_filling_level(
    sources: DataFrame, budget: float, total_weight: float, max_passes: int
) -> float:
    """Return the words per unit of weight that fill the budget, with each source capped at `max_passes` epochs.

    Sources are exhausted in ascending order of size / weight. Assuming that exactly the first k are exhausted gives a
    lower bound on the level, so the true level is the maximum over all k.
    """
    ordered = OrderedGroups.of(
        sources, [], [F.col("source_size") / F.col("weight"), "source"]
    )
    sums = ordered.scan(
        size_so_far=running_sum(F.col("source_size")),
        weight_so_far=running_sum(F.col("weight")),
    ).rows
    remaining_budget = budget - max_passes * (
        F.col("size_so_far") - F.col("source_size")
    )
    remaining_weight = F.greatest(
        total_weight - F.col("weight_so_far"), F.lit(0.0)
    ) + F.col("weight")
    return sums.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0


def _build_source_queues(sizes: DataFrame, max_passes: int, seed: int) -> DataFrame:
    """Return one row per document and epoch, with the running total `words_so_far` within its source's `queue`."""
    documents = sizes.groupBy("doc_id", _queue()).agg(F.sum("size").alias("size"))
    doc_epochs = documents.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    )
    shuffled = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    queues = OrderedGroups.of(shuffled, ["queue"], ["epoch", "draw", "doc_id"])
    return queues.scan(words_so_far=running_sum(F.col("size"))).rows


def _select_within_budget(queued: DataFrame, budget: float) -> DataFrame:
    """Sort by virtual finish time and keep each document if at least half of it fits within the budget."""
    finish_time = (F.col("words_so_far") / F.col("weight")).alias("finish")
    with_finish_time = stage(
        queued.select("doc_id", "queue", "epoch", "draw", "size", finish_time)
    )
    ordered = OrderedGroups.of(
        with_finish_time, [], ["finish", "queue", "epoch", "draw", "doc_id"]
    )
    cumulative = ordered.scan(
        mix_position=running_row_number(), served=running_sum(F.col("size"))
    ).rows
    within_budget = cumulative.where(F.col("served") - F.col("size") / 2 <= budget)
    return within_budget.select("doc_id", "queue.source", "epoch", "mix_position")
