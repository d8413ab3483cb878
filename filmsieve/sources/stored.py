"""Parquet outputs that are safe to rerun and to read while a job is writing.

Nothing is overwritten or deleted. Each write goes to a new folder and is committed by adding a
manifest, so an interrupted job leaves the last committed state intact. ``superseded`` lists the
folders that readers no longer use, for a retention policy to remove.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmsieve.filesystem import create_text_file, find_paths, read_text
from filmsieve.functions import quoted
from filmsieve.sources import buckets

_MANIFEST = "_manifest.json"
_VALID_NAME_PATTERN = re.compile(r"[\w-]+")


@dataclass(frozen=True)
class VersionedTableStore:
    """Named tables stored at ``<root>/<name>/<attempt>/``; reads use the last committed attempt."""

    spark: SparkSession
    root: str

    @contextmanager
    def attempt(
        self, name: str, schema: StructType, notes: Mapping[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a new folder to write a table to, and commit it if the block exits successfully."""
        if not _VALID_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot be a folder name; use letters, digits, '-' and '_'"
            )
        attempts = find_paths(self.spark, f"{self.root}/{name}/*-*")
        version = int(basename(attempts[-1]).partition("-")[0]) + 1 if attempts else 1
        folder = f"{self.root}/{name}/{version:06d}-{uuid.uuid4().hex[:12]}"
        yield folder
        manifest = {"schema": schema.jsonValue(), "notes": dict(notes or {})}
        create_text_file(self.spark, f"{folder}/{_MANIFEST}", json.dumps(manifest))

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return a scan of it.

        ``check`` validates the written rows before they are visible to readers, and can raise to
        abort the commit. ``notes`` holds small JSON metadata values to store with the table.
        """
        options = buckets.WRITE_OPTIONS if buckets.BUCKET in df.columns else {}
        with self.attempt(name, df.schema, notes) as folder:
            df.write.options(**options).parquet(folder, partitionBy=list(partition_by))
            stored = self._scan(df.schema, [folder])
            if check:
                check(stored)
        return stored

    def names(self) -> list[str]:
        """Return the sorted names of all published tables."""
        return sorted(self._current_folders("*"))

    def read(self, *names: str) -> DataFrame:
        """Read the named tables (all by default), which must have the same columns."""
        folders = [self.folder(name) for name in names] or [
            *self._current_folders("*").values()
        ]
        if not folders:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return self._scan(
            StructType.fromJson(self._manifest(folders[0])["schema"]), folders
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata that a table was published with."""
        return self._manifest(self.folder(name))["notes"]

    def folder(self, name: str) -> str:
        """Return the path of a table's current version, for readers that do not use this class."""
        folder = self._current_folders(name).get(name)
        if folder is None:
            raise FileNotFoundError(f"nothing is published as {name} in {self.root}")
        return folder

    def superseded(self) -> list[str]:
        """List the attempt folders, committed or not, that a later commit has replaced."""
        current = self._current_folders("*")
        attempts = find_paths(self.spark, f"{self.root}/*/*-*")
        return [
            path for path in attempts if path < current.get(basename(dirname(path)), "")
        ]

    def _current_folders(self, pattern: str) -> dict[str, str]:
        committed = map(
            dirname, find_paths(self.spark, f"{self.root}/{pattern}/*/{_MANIFEST}")
        )
        return {basename(dirname(folder)): folder for folder in committed}

    def _manifest(self, folder: str) -> dict[str, Any]:
        return json.loads(read_text(self.spark, f"{folder}/{_MANIFEST}"))

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        # Spark moves partition columns to the end; the select restores the column order.
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .select(*map(quoted, schema.names))
        )


class MergeOnReadTable:
    """A keyed table updated in numbered batches, with a write cost that depends on the batch.

    Batches are stored unmerged. ``merge`` must reduce any mix of stored rows to one row per key
    with the same columns; it is applied at read time, to changed keys only. Compaction is
    size-tiered: once more than ``compact_after`` parts contain the same number of batches, they are
    merged into one, so a row is rewritten a logarithmic number of times. Each batch records the
    parts that are active after it, and the next batch starts from that list. If ``found_by`` is
    set, parts are bucketed by that column for ``versions_before`` lookups.
    """

    compact_after = 7

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        found_by: str | None = None,
    ) -> None:
        self._parts = VersionedTableStore(spark, root)
        self._keys = list(keys)
        self._merge = merge
        self._found_by = found_by

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch number."""
        return max(
            (int(name) + 1 for name in self._parts.names() if name.isdigit()), default=0
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the last batch."""
        return self._parts.notes(_batch_name(self._last_batch()))["notes"]

    def add(
        self, number: int, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Write batch ``number``, with one row per non-null key, and return the stored rows.

        Batch numbers are sequential from 0. Adding the last batch again replaces it, so a job can
        safely retry that batch after an interruption.
        """
        name = _batch_name(number)
        parts = {**self._compacted(self._parts_after(number - 1), name), name: 1}
        manifest = {"parts": parts, "notes": dict(notes or {})}
        return self._parts.publish(name, self._laid_out(rows), notes=manifest).drop(
            buckets.BUCKET
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. If changes are small, the base is scanned but not shuffled."""
        return self._merged(*self._parts_after(self._last_batch()))

    def versions_before(self, number: int, lookup_df: DataFrame) -> DataFrame:
        """Return the unmerged rows stored before batch ``number`` in ``lookup_df``'s buckets."""
        stored = self._parts.read(*self._parts_after(number - 1))
        return buckets.filter_matching_buckets(stored, lookup_df, self._found_by)

    def superseded(self) -> list[str]:
        """List the folders that a later attempt or a compaction has replaced."""
        last = self._last_batch()
        # Retain the parts from before the last batch too, since a retry of that batch needs them.
        active = {*self._parts_after(last), *self._parts_after(last - 1)}
        compacted = [
            n for n in self._parts.names() if n not in active and n < _batch_name(last)
        ]
        return sorted([*self._parts.superseded(), *map(self._parts.folder, compacted)])

    def _last_batch(self) -> int:
        if batch_count := self.batches():
            return batch_count - 1
        raise FileNotFoundError(f"no batch has been stored in {self._parts.root}")

    def _parts_after(self, number: int) -> dict[str, int]:
        """Return the parts active after a batch, oldest first, mapped to their batch counts."""
        return self._parts.notes(_batch_name(number))["parts"] if number >= 0 else {}

    def _compacted(self, parts: dict[str, int], batch_name: str) -> dict[str, int]:
        size, to_merge = 1, []
        while (
            len(tier := [n for n in parts if parts[n] == size]) + bool(to_merge)
            > self.compact_after
        ):
            to_merge = tier + to_merge
            size = sum(map(parts.get, to_merge))
        if not to_merge:
            return parts
        name = f"{batch_name}-base"
        self._parts.publish(
            name, self._laid_out(self._merged(*to_merge), across_files=True)
        )
        return {
            part: count for part, count in parts.items() if part not in to_merge
        } | {name: size}

    def _laid_out(self, rows: DataFrame, across_files: bool = False) -> DataFrame:
        if not self._found_by:
            return rows
        return buckets.sort_by_bucket(rows, self._found_by, across_files)

    def _merged(self, base_part: str, *delta_parts: str) -> DataFrame:
        base = self._parts.read(base_part).drop(buckets.BUCKET)
        if not delta_parts:
            return base
        changes = self._parts.read(*delta_parts).drop(buckets.BUCKET)
        changed_keys = changes.select(*self._keys)
        matched = base.join(changed_keys, self._keys, "left_semi")
        merge_input = changes.unionByName(matched, allowMissingColumns=True)
        merged = self._merge(merge_input).select(*map(quoted, base.columns))
        return merged.unionByName(base.join(changed_keys, self._keys, "left_anti"))


def _batch_name(number: int) -> str:
    return f"{number:010d}"
