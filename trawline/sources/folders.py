"""Atomic, idempotent writes to plain Parquet folders.

Every write goes to a new subfolder, a *part*, which becomes visible once its commit marker exists. Nothing is renamed,
overwritten or deleted, so this is safe on object stores, and a failed job leaves the previous table readable. Writes
have sequence numbers, and a part's name contains the range of writes that it covers:

    000000-000007_merged_3f9c1a2b/    supersedes the eight parts that were compacted into it
    000008-000008_round-8_77d01c4e/   a single write, whose label makes a replay a no-op

Later writes are grouped into numbered *chapters*, subfolders with a fixed number of writes each. Listings of completed
chapters are cached, so finding the current parts lists only the latest few, however long a stream has run.

A folder supports one writer at a time and any number of readers.
"""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trawline.files import HadoopFileSystem
from trawline.plans.staging import CountedRows, write_counted

log = logging.getLogger(__name__)

MERGE_FANOUT = 8
WRITES_PER_CHAPTER = 32

_MERGED_LABEL = "merged"
_COMMIT_MARKER = "_COMMITTED-"
_COMMITTED_PART_PATTERN = re.compile(
    rf"(.*/(\d+)-(\d+)_([^/]+)_[0-9a-f]+)/{_COMMIT_MARKER}(\d+)"
)

PartWriter = Callable[[str], int]


@dataclass(frozen=True)
class Part:
    path: str
    first: int
    last: int
    label: str
    count: int

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


def _precedence(part: Part) -> tuple:
    """Return a sort key that orders newer parts first, and a merged part before its source parts."""
    return -part.last, part.first, part.label != _MERGED_LABEL


def validate_label(label: str) -> str:
    """Check that a label is safe in a folder name. Spark skips folders that start with a dot or an underscore."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", label):
        raise ValueError(
            f"{label!r} must start with a letter or digit and hold only those, '.', '_' and '-'"
        )
    return label


class PartFolder:
    """The committed parts at a location. A `PartWriter` writes a new part to a path and returns its row count."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.absolute(location)
        self._finished: dict[int, list[Part]] = {}

    def exists(self) -> bool:
        return self._files.exists(self.location)

    def holds(self, path: str) -> bool:
        """Return whether the normalized path is inside this folder."""
        return self._files.normalized(path).startswith(f"{self.location}/")

    def create(self) -> None:
        """Create the folder so that it can be distinguished from other locations before its first write."""
        self._files.make_folder(self.location)

    def committed(self) -> list[Part]:
        """Return all committed parts, including superseded ones."""
        last_chapter = self._last_chapter()
        return [
            part
            for chapter in range(last_chapter + 1)
            for part in self._listed(chapter, last_chapter)
        ]

    def parts(self) -> list[Part]:
        """Return the current parts, oldest first. Chapters with only superseded parts are skipped."""
        visible: list[Part] = []
        chapter = last_chapter = self._last_chapter()
        while chapter >= 0:
            for part in sorted(self._listed(chapter, last_chapter), key=_precedence):
                if not visible or part.last < visible[-1].first:
                    visible.append(part)
            chapter = (
                min(chapter - 1, (visible[-1].first - 1) // WRITES_PER_CHAPTER)
                if visible
                else chapter - 1
            )
        return visible[::-1]

    def current(self) -> Part:
        """Return the latest part of a folder in which each write replaces the previous one."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return parts[-1]

    def superseded(self) -> list[str]:
        """Return the superseded part paths. A retention policy may expire them once no job reads or replays them."""
        committed = self.committed()
        return sorted(
            {part.path for part in committed} - {part.path for part in self.parts()}
        )

    def next_number(self) -> int:
        return max((part.last + 1 for part in self.parts()), default=0)

    def add_part(
        self, write: PartWriter, label: str | None = None, replace: bool = False
    ) -> Part:
        """Commit a part, superseding all earlier ones if `replace` is set. A reused label returns the existing part."""
        committed = self.committed() if label else self.parts()
        sequence_number = max((part.last + 1 for part in committed), default=0)
        existing_part = next((part for part in committed if part.label == label), None)
        return existing_part or self._commit(
            write,
            0 if replace else sequence_number,
            sequence_number,
            label or "unlabelled",
        )

    def merge_parts(self, merge: Callable[[list[Part], str], int]) -> None:
        """Run size-tiered compaction on the latest parts, so that each row is rewritten only O(log(writes)) times."""
        while (
            len(latest_parts := self.parts()[-MERGE_FANOUT:]) == MERGE_FANOUT
            and latest_parts[0].writes <= latest_parts[-1].writes
        ):
            self.rewrite(latest_parts, merge)

    def rewrite(
        self, parts: list[Part], merge: Callable[[list[Part], str], int]
    ) -> None:
        """Replace consecutive parts with a single merged part."""
        self._commit(
            lambda path: merge(parts, path),
            parts[0].first,
            parts[-1].last,
            _MERGED_LABEL,
        )

    def _chapter_path(self, chapter: int) -> str:
        return f"{self.location}/chapter-{chapter:06}" if chapter else self.location

    def _last_chapter(self) -> int:
        path = self._files.find_last(self.location, "chapter-*")
        return int(path.rpartition("-")[2]) if path else 0

    def _listed(self, chapter: int, last_chapter: int) -> list[Part]:
        if chapter in self._finished:
            return self._finished[chapter]
        markers = map(
            _COMMITTED_PART_PATTERN.fullmatch,
            self._files.find(self._chapter_path(chapter), f"[0-9]*/{_COMMIT_MARKER}*"),
        )
        parts = [
            Part(m[1], int(m[2]), int(m[3]), m[4], int(m[5])) for m in markers if m
        ]
        if chapter < last_chapter:
            self._finished[chapter] = parts
        return parts

    def _commit(self, write: PartWriter, first: int, last: int, label: str) -> Part:
        chapter = last // WRITES_PER_CHAPTER
        path = f"{self._chapter_path(chapter)}/{first:06}-{last:06}_{validate_label(label)}_{uuid.uuid4().hex[:8]}"
        count = write(path)
        self._files.touch(f"{path}/{_COMMIT_MARKER}{count}")
        self._finished.pop(chapter, None)
        log.info("committed %d rows to %s", count, path)
        return Part(path, first, last, label, count)


def distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Used as the `combine` function for tables with set semantics."""
    return rows.distinct()


class TableFolder(PartFolder):
    """A merge-on-read table stored in parts.

    `combine` reduces rows from multiple parts to the table's rows, for example the latest row per key, so an upsert
    only writes the changed rows. It must be associative and preserve the schema, and the rows within each write must
    already be combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, location)
        self.schema = schema
        self.combine = combine

    def scan(self, parts: list[Part] | None = None) -> DataFrame:
        """Read the given parts, or the current ones by default, without applying `combine`."""
        paths = [
            part.path
            for part in (self.parts() if parts is None else parts)
            if part.count
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self.schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        parts = [part for part in self.parts() if part.count]
        return self.combine(self.scan(parts)) if len(parts) > 1 else self.scan(parts)

    def written(self, label: str) -> CountedRows | None:
        """Return the rows committed under a label, or None if there is no such commit."""
        return next(
            (
                CountedRows(self.scan([part]), part.count)
                for part in self.committed()
                if part.label == label
            ),
            None,
        )

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        replace: bool = False,
        expected_rows: int = 0,
    ) -> CountedRows:
        """Append rows and return them as stored. If the label is already committed, return that write instead."""
        part = self.add_part(
            lambda path: self._write(rows, path, expected_rows), label, replace
        )
        return CountedRows(self.scan([part]), part.count)

    def upsert(
        self, rows: DataFrame, label: str | None = None, expected_rows: int = 0
    ) -> CountedRows:
        """Append rows, then compact parts if needed so that reads stay cheap after any number of writes."""
        stored = self.append(rows, label, expected_rows=expected_rows)
        self.merge_parts(self._merge)
        return stored

    def _merge(self, parts: list[Part], path: str) -> int:
        return self._write(
            self.combine(self.scan(parts)), path, sum(part.count for part in parts)
        )

    def _write(self, rows: DataFrame, path: str, expected_rows: int) -> int:
        """Write a part. Subclasses may choose its layout based on `expected_rows`, if known."""
        return write_counted(rows, path)
