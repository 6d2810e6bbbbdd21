"""Detects hot keys in a scan and salts their rows.

Adaptive query execution detects skew from compressed partition sizes, so it misses skew caused by
many identical rows. Such duplicates come directly from table scans, where counting them is cheap.
"""

import math
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.sources.sizes import is_small, shuffle_partitions

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4
_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "SubqueryAlias"}


class HotKeys:
    """Estimates how many salts each key needs, in proportion to its frequency in ``df``.

    Frequencies come from a sample of the key columns. The estimate affects only which task gets a
    row, never whether the row is processed. Only large, simple scans are sampled, so no join or
    aggregation runs twice; any other input is treated as having no hot keys.
    """

    def __init__(self, df: DataFrame, *key_columns: str):
        self._rows = df
        self._key_columns = key_columns

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts)

    @cached_property
    def can_probe(self) -> bool:
        """Whether the input is a large scan followed only by narrow transformations."""
        node = self._rows._jdf.queryExecution().analyzed()
        while node.nodeName() in _NARROW_PLAN_NODES:
            node = node.child()
        return node.children().isEmpty() and not is_small(self._rows)

    def divided(self) -> DataFrame:
        """Add a ``SALT`` column: one of the key's salts for a hot key, and 0 otherwise.

        The salt is derived from the row's position in its file. This separates identical rows and
        is deterministic, so downstream filters can still be pushed down to the scan.
        """
        position = (
            "hash(_metadata)" if self._is_from_files() else "spark_partition_id()"
        )
        salt_expr = (
            f"IF({self._salts} > 1, pmod({position}, {self._salts}), 0) AS {SALT}"
        )
        return self._rows.selectExpr("*", salt_expr)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its key."""
        return df.selectExpr("*", f"explode(sequence(0, {self._salts} - 1)) AS {SALT}")

    def only(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows with a hot key."""
        return df.filter(f"{self._salts} > 1")

    def _is_from_files(self) -> bool:
        plan = self._rows._jdf.queryExecution().analyzed()
        is_file_scan = plan.collectLeaves().head().nodeName() == "LogicalRelation"
        return is_file_scan and plan.metadataOutput().nonEmpty()

    @cached_property
    def _hash(self) -> str:
        """SQL expression for a null-safe key hash that is independent of column type width."""
        types = dict(self._rows.dtypes)
        columns = (f"try_cast({name} AS {types[name]})" for name in self._key_columns)
        return f"xxhash64({', '.join(columns)})"

    @cached_property
    def _salts(self) -> str:
        """SQL expression for a row's salt count, using one hash set lookup per power of two."""
        cases = "".join(
            f"WHEN {self._hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_salts} "
            for num_salts, hashes in self._hashes_by_salts.items()
        )
        return f"CASE {cases}ELSE 1 END" if cases else "1"

    @cached_property
    def _hashes_by_salts(self) -> dict[int, list[int]]:
        if not self.can_probe:
            return {}
        # A hot key has over 1 / num_buckets of the rows, so fewer than num_buckets keys are hot.
        num_buckets = shuffle_partitions(self._rows) * _SALTS_PER_PARTITION
        sample = self._rows.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
            f"{self._hash} AS key"
        )
        counts_with_total = sample.rollup("key").count().orderBy(F.desc("count"), "key")
        (_, total), *top_keys = counts_with_total.take(num_buckets + 1) or [(None, 0)]
        hot_hashes = defaultdict(list)
        for key_hash, count in top_keys:
            if num_buckets * count > total:
                hot_hashes[
                    2 ** math.ceil(math.log2(num_buckets * count / total))
                ].append(key_hash)
        return hot_hashes
