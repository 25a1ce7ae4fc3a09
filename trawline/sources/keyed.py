"""Tables optimized for key lookups rather than full scans."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.plans import seeks
from trawline.plans.joins import disable_broadcast, prefilter
from trawline.plans.staging import CountedRows, stage_counted, write_counted
from trawline.sources.folders import Part, TableFolder

ROWS_PER_BUCKET = 2**19
# Maximum lookup keys shuffled to one bucket. A part with too few buckets for a batch is tiny compared to that batch.
MAX_KEYS_PER_TASK = 2**23
# Approximate size of a row with a page body, relative to a row with only a URL.
PAGE_WEIGHT = 64

# Every bucket spans the full hash range. Rows are sorted by an address prefixed with the bucket ID, so that a key
# lookup matches a Parquet page only in its own bucket's file.
_HASH, _ADDRESS = "key_hash", "key_address"


class _BucketedPart(NamedTuple):
    part: Part
    buckets: int
    rows: DataFrame

    def seek(self, hashes: list[tuple[int, int]]) -> DataFrame:
        """Look up rows by key hash. `hashes` pairs each key hash with the hash that Spark uses to assign its bucket."""
        addresses = {
            key_hash: bucket_hash % self.buckets << 32 | key_hash % 2**32
            for key_hash, bucket_hash in hashes
        }

        def build_predicate(key_hashes: list[int]) -> Column:
            return seeks.is_in_integers(_HASH, key_hashes) & seeks.is_in_integers(
                _ADDRESS, map(addresses.get, key_hashes)
            )

        return seeks.seek(
            self.rows, sorted(addresses, key=addresses.get), build_predicate
        )


class KeyedTable(TableFolder):
    """A table whose large parts are stored as Spark tables, bucketed and sorted by a hash of `key`.

    A small batch of keys reads one Parquet page of one bucket per key. A large batch uses a bucketed join, which
    shuffles only the batch. Parts smaller than one bucket are stored as plain files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        row_weight: int = 1,
    ):
        super().__init__(spark, location, schema, combine)
        self._key, self._row_weight = key, row_weight
        self._opened: dict[Part, _BucketedPart | None] = {}

    def matching(self, probes: CountedRows) -> DataFrame:
        """Return uncombined candidate rows for the keys in `probes`. Callers must follow up with an exact join."""
        candidates, parts_to_join = self._seek(probes)
        for _, num_buckets, rows in parts_to_join:
            hashes = (
                self._hashes(probes)
                .repartition(num_buckets, _HASH)
                .hint("shuffle_hash")
            )
            candidates = candidates.unionByName(
                rows.join(hashes, _HASH, "left_semi").drop(_HASH, _ADDRESS)
            )
        return candidates

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        if not self._bucketed(self.parts()):
            return rows.join(
                disable_broadcast(self.scan().select(self._key)), self._key, "left_anti"
            )
        probes = stage_counted(rows)
        key = F.col(self._key)
        stored_key = F.col("_held")
        candidates, parts_to_join = self._seek(probes)
        unmatched = probes.rows.join(
            disable_broadcast(candidates.select(self._key)), self._key, "left_anti"
        )
        # Use `between` because an equality would add a second join key, which the buckets are not partitioned by.
        join_condition = (F.xxhash64(key) == F.col("_held_hash")) & key.between(
            stored_key, stored_key
        )
        for _, _, stored in parts_to_join:
            stored_keys = stored.select(
                key.alias("_held"), F.col(_HASH).alias("_held_hash")
            )
            unmatched = unmatched.join(
                disable_broadcast(stored_keys), join_condition, "left_anti"
            )
        return unmatched

    def upsert(
        self, rows: DataFrame, label: str | None = None, expected_rows: int = 0
    ) -> CountedRows:
        """Upsert rows, immediately rewriting the new part into buckets if it is much larger than expected."""
        stored = super().upsert(rows, label, expected_rows)
        if self._buckets_for(stored.count) > 1 and not self._bucketed(
            latest_parts := self.parts()[-1:]
        ):
            self.rewrite(latest_parts, self._merge)
        return stored

    def _hashes(self, probes: CountedRows) -> DataFrame:
        return probes.rows.select(F.xxhash64(self._key).alias(_HASH)).distinct()

    def _seek(self, probes: CountedRows) -> tuple[DataFrame, list[_BucketedPart]]:
        """Return candidate rows from plain parts and point lookups, and the bucketed parts that still need a join."""
        parts = self.parts()
        bucketed_parts = [
            bucketed
            for bucketed in self._bucketed(parts)
            if probes.count <= bucketed.buckets * MAX_KEYS_PER_TASK
        ]
        plain_parts = [
            part
            for part in parts
            if all(part != bucketed.part for bucketed in bucketed_parts)
        ]
        candidates = prefilter(self.scan(plain_parts), probes, self._key)
        parts_to_join = []
        collect_hashes = cache(
            lambda: self._hashes(probes).select(_HASH, F.hash(_HASH)).collect()
        )
        for bucketed in bucketed_parts:
            if probes.count > seeks.max_useful_seeks(
                bucketed.part.count // seeks.rows_per_page(self._row_weight)
            ):
                parts_to_join.append(bucketed)
            else:
                candidates = candidates.unionByName(
                    bucketed.seek(collect_hashes()).drop(_HASH, _ADDRESS)
                )
        return candidates, parts_to_join

    def _buckets_for(self, rows: int) -> int:
        return 1 << (rows * self._row_weight // ROWS_PER_BUCKET).bit_length()

    def _write(self, rows: DataFrame, path: str, expected_rows: int) -> int:
        if (num_buckets := self._buckets_for(expected_rows)) == 1:
            return write_counted(rows, path)
        address = seeks.address(
            F.pmod(F.hash(_HASH), F.lit(num_buckets)), F.pmod(_HASH, F.lit(2**32))
        )
        partitioned = (
            rows.withColumn(_HASH, F.xxhash64(self._key))
            .repartition(num_buckets, _HASH)
            .withColumn(_ADDRESS, address)
        )
        page_rows = seeks.rows_per_page(self._row_weight)
        folder = f"{path}/buckets-{num_buckets}"
        options = seeks.seek_write_options(_HASH, page_rows) | seeks.seek_write_options(
            _ADDRESS, page_rows
        )
        with self._catalog_entry() as table_name:
            partitioned.write.bucketBy(num_buckets, _HASH).sortBy(_ADDRESS).saveAsTable(
                table_name, "parquet", path=folder, **options
            )
        return self.spark.read.schema(self.schema).parquet(folder).count()

    def _bucketed(self, parts: list[Part]) -> list[_BucketedPart]:
        """Return the large, bucketed parts. Parts are immutable, so each is opened once and cached."""
        large_parts = [part for part in parts if self._buckets_for(part.count) > 1]
        self._opened = {
            part: self._opened[part] if part in self._opened else self._open(part)
            for part in large_parts
        }
        return [bucketed for bucketed in self._opened.values() if bucketed]

    def _open(self, part: Part) -> _BucketedPart | None:
        if not (folder := self._files.find_last(part.path, "buckets-*")):
            return None
        num_buckets = int(folder.rpartition("-")[2])
        columns = f"{self.schema}, {_HASH} bigint, {_ADDRESS} bigint"
        layout = f"CLUSTERED BY ({_HASH}) SORTED BY ({_ADDRESS}) INTO {num_buckets} BUCKETS LOCATION {{folder}}"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet {layout}",
                folder=folder,
            )
            return _BucketedPart(part, num_buckets, self.spark.table(table_name))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
        table_name = f"keyed_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
