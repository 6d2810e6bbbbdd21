"""Tables that support upserts by key through atomic, idempotent commits."""

import json
from collections import defaultdict
from collections.abc import Container, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.frames import distinct_values, union_all
from starshelf.operators.joins import skew_join
from starshelf.operators.ordering import first_per_group
from starshelf.sources import files
from starshelf.sources.scratch import materialize_if_large
from starshelf.sources.tables import Table, validate_commit_label

BUCKETS = 16

_METADATA_FIELDS = ("_removed boolean", "_commit int", "_folder int", "folder int")
# Commits written by this process, by table path. Only these are eligible for cleanup.
_own_commits: dict[str, set[int]] = defaultdict(set)


def hash_bucket_sql(*columns: str) -> str:
    """Return a SQL expression that hashes keys evenly into buckets."""
    return f"pmod(hash({', '.join(columns)}), {BUCKETS})"


class _CommitState(NamedTuple):
    """The latest commit and each partition's active commits, oldest first."""

    number: int
    label: str | None
    layers: dict[int, list[int]]


class KeyedTable:
    """A single-writer, merge-on-read Parquet table with a snapshot and deltas per partition.

    A commit writes its data files before its marker, so an interrupted commit leaves the previous
    state readable. Each commit has a label that acts as an idempotency key. An upsert writes only
    the changed rows, and a partition is compacted after ``compact_after`` upserts to it. ``folder``
    is a SQL expression for a row's non-null partition ID, by default a hash bucket of its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        key: Sequence[str],
        compact_after: int = 16,
        folder: str | None = None,
    ):
        self._spark = spark
        self._path = f"{root}/{table.name}"
        self._table = table
        self._key = list(key)
        self._compact_after = compact_after
        self._folder = folder or hash_bucket_sql(*key)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return (
            files.exists(self._spark, self._receipt(label))
            or self._state().label == label
        )

    def read(
        self, partitions: Container[int] | None = None, reused: bool = False
    ) -> DataFrame:
        """Read the current rows of all or selected partitions. The result survives one compaction.

        Set ``reused`` to materialize the changed keys first. Spark then knows whether they are
        small enough to broadcast, which avoids shuffling the snapshots on every use.
        """
        layer_paths = {
            partition: [
                f"{self._layer(n).path(self._path)}/folder={partition}" for n in commits
            ]
            for partition, commits in self._state().layers.items()
            if partitions is None or partition in partitions
        }
        if not layer_paths:
            return self._table.empty(self._spark)
        reader = self._spark.read.schema(self._layer(0).schema)
        df = reader.parquet(*(paths[0] for paths in layer_paths.values()))
        if delta_paths := [
            path for paths in layer_paths.values() for path in paths[1:]
        ]:
            deltas = reader.parquet(*delta_paths)
            key = [*self._key, "_folder"]
            latest_deltas = first_per_group(
                deltas, key, [F.desc("_commit"), "_removed"]
            )
            delta_keys = (
                materialize_if_large(deltas.select(*key))
                if reused
                else deltas.select(*key)
            )
            df = union_all([skew_join(df, delta_keys, key, "left_anti"), latest_deltas])
        return df.filter("NOT _removed").selectExpr(*self._table.columns)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only their partitions."""
        candidates = self.read(distinct_values(keys_df, self._folder))
        return skew_join(candidates, keys_df.select(*self._key), self._key, "left_semi")

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed here."""
        if not self.has(label):
            self._commit(self._placed(df), label, rewritten=list(self._state().layers))

    def upsert(
        self, df: DataFrame, label: str, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert the rows of ``df`` by key.

        A row that changes partition must also appear in ``removed`` with its previous values.
        """
        if self.has(label):
            return
        changes = self._placed(df)
        if removed is not None and self._state().layers:
            tombstones = removed.selectExpr(
                *self._key, f"{self._folder} AS _folder", "true AS _removed"
            )
            changes = union_all([changes, tombstones])
        layers = self._commit(changes, label)
        if to_compact := [
            p for p, commits in layers.items() if len(commits) > self._compact_after
        ]:
            self._commit(
                self._placed(self.read(to_compact)), label, rewritten=to_compact
            )

    def _placed(self, df: DataFrame) -> DataFrame:
        metadata_exprs = f"{self._folder} AS _folder", "false AS _removed"
        return df.selectExpr(*self._table.columns, *metadata_exprs)

    def _layer(self, commit_id: int) -> Table:
        fields = (*self._table.fields, *_METADATA_FIELDS)
        return replace(
            self._table, name=f"{commit_id:010d}", fields=fields, folders=("folder",)
        )

    def _mark(self, commit_id: int) -> str:
        return f"{self._path}/_commits/{commit_id:010d}"

    def _receipt(self, label: str) -> str:
        return f"{self._path}/_labels/{validate_commit_label(label)}"

    def _state(self) -> _CommitState:
        latest = files.max_file_name(self._spark, f"{self._path}/_commits/[0-9]*")
        if latest is None:
            return _CommitState(-1, None, {})
        label, layers = json.loads(
            files.read_marker(self._spark, self._mark(int(latest)))
        )
        return _CommitState(int(latest), label, dict(layers))

    def _commit(
        self, df: DataFrame, label: str, rewritten: Sequence[int] = ()
    ) -> dict[int, list[int]]:
        previous = self._state()
        commit_id = previous.number + 1
        layer = self._layer(previous.number + 1)
        layer.write(
            df.selectExpr("*", f"{commit_id} AS _commit", "_folder AS folder"),
            self._path,
        )
        layers = {
            p: commits for p, commits in previous.layers.items() if p not in rewritten
        }
        for partition in layer.folder_numbers(self._spark, self._path):
            layers[partition] = [*layers.get(partition, []), commit_id]
        if previous.label not in (None, label):
            files.mark(self._spark, self._receipt(previous.label))
        files.mark(
            self._spark,
            self._mark(commit_id),
            json.dumps([label, list(layers.items())]),
        )
        if rewritten:
            self._release(needed={previous.number}.union(*previous.layers.values()))
        _own_commits[self._path].add(commit_id)
        return layers

    def _release(self, needed: set[int]) -> None:
        for commit_id in _own_commits[self._path] - needed:
            files.remove_owned_path(
                self._spark, self._layer(commit_id).path(self._path)
            )
            files.remove_owned_path(self._spark, self._mark(commit_id))
        _own_commits[self._path] &= needed
