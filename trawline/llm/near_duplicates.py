"""Near-duplicate detection by an n-gram Jaccard self-join on parity sketches.

The join has no false negatives; shingles are compared by their 64-bit hashes. Two texts are *linked* if they meet the
similarity threshold.

1. Texts with identical shingle sets form an equivalence class, represented by its minimum id.
2. Sketches are joined on their keys within each size band. Most texts have too many unique keys to link with any other
   text and are pruned here.
3. The remaining texts drop their most frequent keys, such as those from boilerplate. Each remaining key assigns its
   text to the neighbourhood of the minimum sketch id with that key, so linked texts always share a neighbourhood.
4. Neighbourhoods are split into blocks of bounded size, whose folded sketches are compared by Hamming distance.
5. Only texts in a pair that passes this filter are shuffled to the tile (pair of blocks) where they are verified. Pages
   that share a template but stay below the threshold are therefore compared only as sketches. Candidate pairs are never
   materialised as rows.

Rows with the same id count as one document, which can link through any of its texts. Rows with a null id or no words
are never linked.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trawline.llm.parity import (
    ShingleSets,
    SimilarityRule,
    Sketches,
    fold_to_common_width,
    candidate_pair_mask,
    verified_links,
)
from trawline.llm.texts import changes, map_texts, portions, to_utf8, whole_text
from trawline.plans.components import compose_label_mappings, find_connected_components
from trawline.plans.joins import (
    salted_join_summaries,
    lookup_join,
    salted_join,
    with_group_aggregates,
    anti_join,
)
from trawline.plans.staging import CountedRows, stage, stage_counted, compute_and_stage
from trawline.session import get_shuffle_partitions

# Bytes of text per map-side combine of keys, and the number of shingles whose keys go to one shuffle bucket.
COMBINE_BUFFER_BYTES = 2**23
SHINGLES_PER_BUCKET = 2**19
# A tile is two blocks. A text's weight is its shingle count plus a constant, which bounds a tile's bytes and pairs.
BLOCK_WEIGHT = 2**19
TEXT_WEIGHT = 2048
# Sketches are much smaller than texts, so this many blocks are filtered together.
BLOCKS_PER_GROUP = 16

_PAIRS_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "jaccard": pa.float64()}
)
_TILE_MEMBER_COLUMNS = "neighbourhood", "tile", "doc_id", "label"


def _compute_signatures(texts: pa.Array, rule: SimilarityRule) -> pa.Array:
    sets = ShingleSets.of(texts, rule)
    sketches = Sketches.of(sets, rule)
    offsets = np.searchsorted(sketches.texts, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    structs = pa.StructArray.from_arrays(
        [sketches.ids, sketches.spare], ["sketch", "spare"]
    )
    columns = [
        sets.sizes,
        *sets.digests.T,
        pa.ListArray.from_arrays(offsets, structs),
        sets.sketches().cast("binary"),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "high", "low", "sketches", "folded"]
    )


def _mark_shared_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (key, sketch id) rows by key and set the id's lowest bit where multiple sketches share the key.

    Also returns a mask of the first row for each key.
    """
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    is_first = changes(entries[:, 0])
    starts = np.flatnonzero(is_first)
    is_shared = np.minimum.reduceat(entries[:, 1] & ~1, starts) != np.maximum.reduceat(
        entries[:, 1], starts
    )
    entries[:, 1] |= is_shared[np.cumsum(is_first) - 1]
    return entries, is_first


def _shared_keys(texts: DataFrame, rule: SimilarityRule, shingles: int) -> DataFrame:
    """Return a (`sketch`, `key`) row for each key shared with another sketch. The result may contain duplicates.

    Nearly all keys are unique, so they are shuffled as packed arrays rather than rows. A task sends each key to its
    bucket only once: further occurrences are already flagged as shared and are salted across buckets to avoid hot keys.
    """
    num_buckets = 1 + shingles // SHINGLES_PER_BUCKET

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in (
            chunk
            for batch in batches
            for chunk in portions(batch["text"], COMBINE_BUFFER_BYTES)
        ):
            sketch_chunks = (
                Sketches.of(ShingleSets.of(chunk, rule), rule)
                for chunk in portions(buffer)
            )
            key_rows = [
                np.column_stack((chunk.keys, np.repeat(chunk.ids, chunk.key_counts)))
                for chunk in sketch_chunks
            ]
            entries, is_first = _mark_shared_keys(np.concatenate(key_rows))
            emit_idx = np.flatnonzero(is_first | (entries[:, 1] & 1))
            buckets = (
                np.where(is_first, entries[:, 0], entries[:, 0] ^ entries[:, 1])[
                    emit_idx
                ]
                >> 8
            ) % num_buckets
            order = np.argsort(buckets)
            starts = np.flatnonzero(changes(buckets[order]))
            packed = [
                chunk.tobytes()
                for chunk in np.split(entries.take(emit_idx[order], axis=0), starts)[1:]
            ]
            yield pa.record_batch(
                [buckets[order[starts]], pa.array(packed, pa.binary())],
                names=["bucket", "entries"],
            )

    def extract_shared_keys(bucket: pa.Table) -> pa.Table:
        packed, _ = to_utf8(bucket["entries"].combine_chunks())
        entries, _ = _mark_shared_keys(np.frombuffer(packed, np.int64).reshape(-1, 2))
        keys, sketches = entries[(entries[:, 1] & 1).astype(bool)].T
        return pa.table({"sketch": sketches & ~1, "key": keys})

    bucketed = texts.select(whole_text("text").alias("text")).mapInArrow(
        bucket_keys, "bucket bigint, entries binary"
    )
    num_tasks = min(num_buckets, get_shuffle_partitions(texts.sparkSession))
    partitioned = bucketed.withColumn(
        "task", (F.col("bucket") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "bucket").applyInArrow(
        extract_shared_keys, "sketch bigint, key bigint"
    )


def _filter_tile_members(members: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Compare the sketches of block groups `first` and `second`, which may be equal, and assign candidates to tiles."""
    members = members.sort_by("block")
    blocks, groups, sizes, labels = (
        members[name].to_numpy() for name in ("block", "group", "n_shingles", "label")
    )
    folded = fold_to_common_width(members["folded"].combine_chunks())
    starts = np.flatnonzero(changes(blocks))
    second_start = np.searchsorted(groups, members["second"][0].as_py())
    assignments = [np.empty((0, 2), np.int64)]
    for start, end in pairwise([*starts, len(members)]):
        if groups[start] == members["first"][0].as_py() and (
            offset := max(start, second_start)
        ) < len(members):
            is_candidate = candidate_pair_mask(
                folded[start:end],
                sizes[start:end],
                folded[offset:],
                sizes[offset:],
                rule,
            )
            is_candidate &= labels[start:end, None] != labels[offset:]
            right_starts = starts[starts >= offset]
            right_idx = offset + np.flatnonzero(is_candidate.any(axis=0))
            left_idx, block_idx = np.nonzero(
                np.logical_or.reduceat(is_candidate, right_starts - offset, axis=1)
            )
            tiles = (
                blocks[start] << 32
                | blocks[np.concatenate((right_starts[block_idx], right_idx))]
            )
            assignments.append(
                np.column_stack((tiles, np.concatenate((start + left_idx, right_idx))))
            )
    tiles, member_idx = np.unique(np.concatenate(assignments), axis=0).T
    return (
        members.drop_columns("folded")
        .take(member_idx)
        .append_column("tile", [tiles])
        .select(_TILE_MEMBER_COLUMNS)
    )


@dataclass(frozen=True)
class _Candidates:
    """The output of candidate generation, before any pair is verified.

    `classes` has each row's `doc_id`, `n_shingles` and `class_id`. `members` has the `doc_id`, `sketch` and `weight` of
    the class representatives in each `neighbourhood`, and the neighbourhood's number of `blocks`. `sketches` has the
    `n_shingles` and the `folded` bits of each `sketch`.
    """

    texts: DataFrame
    rule: SimilarityRule
    classes: DataFrame
    members: CountedRows
    sketches: DataFrame

    def screen(self, blocked: DataFrame) -> DataFrame:
        """Return tile assignments for members whose sketches indicate a possible link to a different `label`.

        Each member belongs to one `block` out of `blocks`. Only pairs involving the first `leading` blocks are checked.
        """

        def num_groups(blocks: Column) -> Column:
            return F.ceil(blocks / BLOCKS_PER_GROUP)

        def filter_group_pair(members: pa.Table) -> pa.Table:
            return _filter_tile_members(members, rule)

        rule = self.rule
        block = F.col("block")
        leading = F.col("leading")
        own_group = F.col("group")
        group = (
            F.when(block < leading, num_groups(block + 1)).otherwise(
                num_groups(leading) + num_groups(block - leading + 1)
            )
            - 1
        )
        fanout = num_groups(leading) + F.when(
            block < leading, num_groups(F.col("blocks") - leading)
        ).otherwise(0)
        joined = lookup_join(
            CountedRows(blocked, self.members.count), self.sketches, "sketch"
        ).withColumn("group", group)
        joined = joined.withColumn("other", F.explode(F.sequence(F.lit(0), fanout - 1)))
        paired = joined.withColumns(
            {
                "first": F.least(own_group, "other"),
                "second": F.greatest(own_group, "other"),
            }
        )
        keys = "neighbourhood", "first", "second"
        grouped = paired.repartition(
            get_shuffle_partitions(blocked.sparkSession), *keys
        ).groupBy(*keys)
        return stage(
            grouped.applyInArrow(
                filter_group_pair,
                ", ".join(f"{name} bigint" for name in _TILE_MEMBER_COLUMNS),
            )
        )

    def tiles(
        self,
        assignments: DataFrame,
        report: Callable[[ShingleSets, SimilarityRule, np.ndarray], pa.Table],
    ) -> DataFrame:
        """Apply `report` to the texts in each `tile` of each `neighbourhood`, identifying them by `label`."""
        rule = self.rule

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            unique_rows = {
                row
                for batch in batches
                for row in zip(batch["label"].to_pylist(), batch["text"].to_pylist())
            }
            labels, texts = zip(*sorted(unique_rows))
            sets = ShingleSets.of(pa.array(texts, pa.large_string()), rule)
            yield from report(sets, rule, np.array(labels)).to_batches()

        tiled = self.with_texts(assignments.select(*_TILE_MEMBER_COLUMNS))
        return tiled.applyInArrow(
            process_tile, "src bigint, dst bigint, jaccard double"
        )

    def with_texts(self, assignments: DataFrame) -> GroupedData:
        """Join the tile assignments to their `text` and group them by tile."""
        # Tile sizes are skewed, so range-partition the assignments to balance row counts before joining the texts.
        tile_keys = ("neighbourhood", "tile")
        num_tasks = get_shuffle_partitions(assignments.sparkSession)
        partitioned = assignments.repartitionByRange(num_tasks, *tile_keys)
        joined = lookup_join(
            stage_counted(partitioned.withColumn("task", F.spark_partition_id())),
            self.texts,
            "doc_id",
        )
        return (
            joined.withColumn("text", whole_text("text"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", *tile_keys)
        )


def _generate_candidates(docs: DataFrame, rule: SimilarityRule) -> _Candidates:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    fields = "n_shingles bigint, high bigint, low bigint, sketches array<struct<sketch bigint, spare bigint>>"
    signature = map_texts(
        partial(_compute_signatures, rule=rule),
        f"struct<{fields}, folded binary>",
        "text",
    ).alias("summary")
    signatures = texts.select("doc_id", signature).select("doc_id", "summary.*")
    digests = signatures.select(
        "doc_id",
        "n_shingles",
        F.struct("high", "low").alias("digest"),
        "sketches",
        "folded",
    )
    staged = stage_counted(digests, shingles=F.sum("n_shingles"))

    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    grouped = staged.rows.where(is_eligible).groupBy(
        "digest", "n_shingles", "sketches", "folded"
    )
    aggregates = F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
    distinct = stage_counted(grouped.agg(*aggregates), most=F.max("copies"))
    class_ids = distinct.rows.select("digest", "class_id", "copies")
    max_copies = distinct.measures["most"] or 0
    with_class_ids = salted_join(
        staged.rows.where(is_eligible),
        class_ids,
        "digest",
        "copies",
        max_copies,
        "doc_id",
    )
    ineligible = staged.rows.where(~is_eligible).select(
        "doc_id", "n_shingles", "doc_id"
    )
    classes = with_class_ids.select("doc_id", "n_shingles", "class_id").union(
        ineligible
    )

    weight = (F.col("n_shingles") + TEXT_WEIGHT).alias("weight")
    sketches = distinct.rows.select(
        F.col("class_id").alias("doc_id"), weight, F.inline("sketches")
    )
    shared_keys = _shared_keys(texts, rule, staged.measures["shingles"] or 0)
    folded = distinct.rows.select(
        F.explode("sketches.sketch").alias("sketch"), "n_shingles", "folded"
    )
    return _Candidates(
        texts,
        rule,
        stage(classes),
        _build_neighbourhoods(sketches, shared_keys),
        folded,
    )


def _build_neighbourhoods(sketches: DataFrame, shared_keys: DataFrame) -> CountedRows:
    # A sketch has fewer keys than its text has words, so these sets stay small regardless of the number of duplicates.
    key_sets = (
        shared_keys.groupBy("sketch")
        .agg(F.collect_set("key").alias("keys"))
        .join(sketches, "sketch")
    )
    exploded = (
        key_sets.where(F.size("keys") > F.col("spare"))
        .withColumn("key", F.explode("keys"))
        .drop("keys")
    )
    counted = with_group_aggregates(
        exploded, "key", "sketch", holders=F.count("*"), neighbourhood=F.min("sketch")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id", "sketch").orderBy(F.desc("holders"), "key")
    )
    rarest_keys = (
        counted.where("holders > 1")
        .withColumn("commonness", frequency_rank)
        .where("commonness > spare")
    )
    members = rarest_keys.select(
        "neighbourhood", "doc_id", "sketch", "weight"
    ).distinct()
    aggregates = {
        "members": F.count("*"),
        "blocks": F.ceil(F.sum("weight") / BLOCK_WEIGHT),
    }
    with_sizes = with_group_aggregates(
        members, "neighbourhood", "doc_id", **aggregates
    ).where("members > 1")
    return stage_counted(with_sizes.drop("members"), most_blocks=F.max("blocks"))


def _block(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _assign_blocks(found: _Candidates, leading: Column) -> DataFrame:
    return found.members.rows.withColumns(
        {"block": _block("blocks"), "leading": leading, "label": F.col("doc_id")}
    )


def _spanning_links(
    sets: ShingleSets, rule: SimilarityRule, labels: np.ndarray
) -> pa.Table:
    """Link each label to the minimum label in its connected component, skipping pairs that are already connected."""
    roots = labels.copy()
    for left, right, _ in verified_links(sets, rule, roots):
        roots[roots == max(roots[left], roots[right])] = min(roots[left], roots[right])
    edges = {
        (src, dst, None)
        for src, dst in zip(roots.tolist(), labels.tolist())
        if src != dst
    }
    return pa.Table.from_struct_array(pa.array(list(edges), pa.struct(_PAIRS_SCHEMA)))


def _all_links(sets: ShingleSets, rule: SimilarityRule, labels: np.ndarray) -> pa.Table:
    links = [
        (*sorted(labels[pair].tolist()), jaccard)
        for *pair, jaccard in verified_links(sets, rule, labels)
    ]
    return pa.Table.from_struct_array(pa.array(links, pa.struct(_PAIRS_SCHEMA)))


def _links_to_first_block(found: _Candidates) -> DataFrame:
    """Compare all pairs in neighbourhoods of up to two blocks. In larger ones, compare each block with the first."""
    return found.tiles(
        found.screen(_assign_blocks(found, F.expr("if(blocks > 2, 1, blocks)"))),
        _spanning_links,
    )


def _links_outside_main_component(found: _Candidates, labels: DataFrame) -> DataFrame:
    """In large neighbourhoods, compare the members outside the largest component with all other members.

    A large cluster of near-duplicates is already connected at this point, so its tile count is linear in its size
    rather than quadratic.
    """
    members = found.members.rows.where("blocks > 2").join(
        labels.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    members = stage(members.withColumn("label", F.coalesce("label", "doc_id")))
    components = members.groupBy("neighbourhood", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    summaries = components.groupBy("neighbourhood").agg(
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("outer"),
        F.sum("n").alias("members"),
    )
    inner = F.col("inner")
    outer = F.col("outer")
    in_main_component = F.col("label") == F.col("main")
    joined = salted_join_summaries(
        members, summaries.where(outer > 0), "neighbourhood", "members", "doc_id"
    )
    block = F.when(in_main_component, outer + _block(inner)).otherwise(_block(outer))
    blocked = stage(
        joined.withColumns({"block": block, "leading": outer, "blocks": outer + inner})
    )
    return found.tiles(found.screen(blocked), _spanning_links)


def _label_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    candidates = _generate_candidates(docs, rule)
    exact_links = candidates.classes.where("doc_id != class_id").selectExpr(
        "class_id AS src", "doc_id AS dst"
    )
    labels = find_connected_components(
        exact_links.union(_links_to_first_block(candidates).select("src", "dst"))
    )
    if (candidates.members.measures["most_blocks"] or 0) > 2:
        labels = stage(labels)
        second_pass_labels = stage(
            find_connected_components(_links_outside_main_component(candidates, labels))
        )
        labels = (
            compose_label_mappings(labels, second_pass_labels)
            .union(second_pass_labels)
            .distinct()
        )
    labelled = candidates.classes.join(
        labels.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "doc_id").alias("component_id"),
        "class_id",
    )


def duplicate_components(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the `doc_id`, `n_shingles`, `component_id` and `class_id` of each row.

    `component_id` is the minimum id in the row's connected component, and `class_id` is the minimum id with an
    identical shingle set. Both are null for a row with a null id.
    """
    return compute_and_stage(
        docs.sparkSession, lambda: _label_components(docs, rule)
    ).rows


def similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between classes as `src < dst` with their `jaccard`, and each row's `doc_id` and `class_id`.

    Exact duplicates are not expanded into pairs, but n distinct, mutually linked texts produce n * (n - 1) / 2 rows.
    """
    candidates = _generate_candidates(docs, rule)
    assignments = candidates.screen(_assign_blocks(candidates, F.col("blocks")))
    return candidates.tiles(
        assignments, _all_links
    ).distinct(), candidates.classes.drop("n_shingles")


def _count_linked_members(tile: pa.Table, rule: SimilarityRule) -> pa.Table:
    """For each label, sum the `members` of its linked classes, counting only the pairs that this tile owns.

    A pair can appear in many tiles. To avoid double counting, it is owned by the tile of its two blocks in the lowest
    neighbourhood that both documents list in `homes`.
    """
    rows = tile.to_pylist()
    by_label, (labels, texts) = {row["label"]: row for row in rows}, zip(
        *{(row["label"], row["text"]) for row in rows}
    )
    current_id = rows[0]["neighbourhood"]
    blocks = set(divmod(rows[0]["tile"], 2**32))
    lower_ids = {
        label: {id_ for id_ in row["homes"] if id_ < current_id}
        for label, row in by_label.items()
    }
    links = verified_links(
        ShingleSets.of(pa.array(texts, pa.large_string()), rule), rule, np.array(labels)
    )
    counts = Counter()
    for left, right in {frozenset((labels[i], labels[j])) for i, j, _ in links}:
        if {by_label[left]["block"], by_label[right]["block"]} == blocks and lower_ids[
            left
        ].isdisjoint(lower_ids[right]):
            counts[left] += by_label[right]["members"]
            counts[right] += by_label[left]["members"]
    return pa.table(
        {
            "class_id": pa.array(counts.keys(), pa.int64()),
            "reach": pa.array(counts.values(), pa.int64()),
        }
    )


def _partial_reach(found: _Candidates, sizes: DataFrame) -> DataFrame:
    """Return partial `reach` counts per `class_id` that sum to the total size of its linked classes.

    There is at most one row per tile assignment.
    """
    rule, members = found.rule, found.members.rows
    # Replicate all texts of an id to each of its neighbourhoods, so the tile that owns a pair cannot miss the link.
    texts = members.join(found.sketches, "sketch").groupBy(
        "doc_id", "n_shingles", "folded"
    )
    sketches = texts.agg(F.min("sketch").alias("sketch")).select("doc_id", "sketch")
    memberships = members.select("neighbourhood", "doc_id", "blocks").distinct()
    found = replace(found, members=stage_counted(memberships.join(sketches, "doc_id")))
    blocked = _assign_blocks(found, F.col("blocks"))
    neighbourhoods = F.collect_set("neighbourhood").over(Window.partitionBy("doc_id"))
    metadata = (
        blocked.select("neighbourhood", "doc_id", "block")
        .distinct()
        .withColumn("homes", neighbourhoods)
    )
    metadata = metadata.join(sizes.withColumnRenamed("class_id", "doc_id"), "doc_id")
    tiled = found.with_texts(
        found.screen(blocked).join(metadata, ["neighbourhood", "doc_id"])
    )
    return tiled.applyInArrow(
        lambda tile: _count_linked_members(tile, rule), "class_id bigint, reach bigint"
    )


def link_counts(docs: DataFrame, rule: SimilarityRule = SimilarityRule()) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links`, the number of other documents in its class or a linked one.

    Exact duplicates are counted from class sizes, and links are counted within the tiles that verify them, so pairs are
    never materialised as rows. A row with a null id has no class and no links.
    """
    candidates = _generate_candidates(docs, rule)
    classes = candidates.classes.drop("n_shingles")
    sizes = stage(
        classes.dropna()
        .distinct()
        .groupBy("class_id")
        .agg(F.count("*").alias("members"))
    )
    cross_class_counts = _partial_reach(candidates, sizes).withColumn(
        "members", F.lit(0)
    )
    grouped = (
        sizes.withColumn("reach", F.col("members") - 1)
        .unionByName(cross_class_counts)
        .groupBy("class_id")
    )
    totals = grouped.agg(
        F.sum("members").alias("members"), F.sum("reach").alias("n_links")
    )
    counted = salted_join_summaries(
        classes, totals, "class_id", "members", "doc_id"
    ).select("doc_id", "class_id", "n_links")
    return counted.unionByName(
        classes.where("class_id IS NULL").withColumn("n_links", F.lit(0))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the minimum id in each connected component and all unlinked rows."""
    spark = docs.sparkSession
    duplicate_ids = compute_and_stage(
        spark,
        lambda: _label_components(docs, rule)
        .where("doc_id != component_id")
        .select("doc_id"),
    )
    return anti_join(docs, duplicate_ids, "doc_id")
