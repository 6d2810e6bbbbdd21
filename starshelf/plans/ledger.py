"""Coordinates loads, appends, streams, refreshes and erasures on a shared warehouse.

Staging is the source of truth for ratings. Each append is written to staging first and then to the
fact table, under the same commit label. Dimensions are derived from stored totals, which track the
appends they include. This state lives in the fact table's directory, so a rebuild discards it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starshelf.functions.reviews import merge_totals
from starshelf.ingest.staging import CATALOG_STAGING, RATINGS_STAGING
from starshelf.operators.frames import union_all
from starshelf.session import run_concurrently
from starshelf.sources import files
from starshelf.sources.scratch import materialize, release
from starshelf.sources.tables import Table, validate_commit_label
from starshelf.warehouse.model import (
    Staging,
    RatingAggregates,
    review_fact,
    user_review_totals,
)
from starshelf.warehouse.schema import DIMENSIONS, FACT, TOTALS_FIELDS
from starshelf.warehouse.storage import (
    recover_and_list_appends,
    store_tables,
    read_staging,
)

_TOTALS_BY_ASIN = Table("totals_by_asin", ("asin string", *TOTALS_FIELDS))
_TOTALS_BY_USER = Table("totals_by_user", ("user_id string", *TOTALS_FIELDS))


def compute_totals(staging: Staging) -> RatingAggregates:
    """Aggregate the staged ratings by asin and by user."""
    return RatingAggregates(staging.rating_totals, user_review_totals(staging))


def combine_totals(*partial_totals: RatingAggregates) -> RatingAggregates:
    """Merge partial aggregates into overall totals by asin and by user."""
    by_asin, by_user = map(union_all, zip(*partial_totals))
    return RatingAggregates(
        merge_totals(by_asin, "asin"), merge_totals(by_user, "user_id")
    )


class Ledger:
    """Tracks commits and totals for the warehouse at ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = f"{FACT.path(root)}/_ledger"
        self.work = f"{self._folder}/work"

    def is_open(self) -> bool:
        """Return whether the tables were built from the stored staging data and can be updated."""
        is_in_sync = all(
            files.exists(self.spark, marker) for marker in self._in_step_marks()
        )
        return is_in_sync or self.stopped_change() is not None

    def rebuild(self) -> None:
        """Rebuild all eight tables and the totals from the stored staging data."""
        append_labels = recover_and_list_appends(self.spark, self.root)
        staging = read_staging(self.spark, self.root)
        totals = RatingAggregates(*map(materialize, compute_totals(staging)))
        staging_with_totals = Staging(staging.ratings, staging.catalog, totals)
        store_tables(staging_with_totals, self.root, includes=append_labels)
        self._write_totals(totals, self._folder, append_labels)
        release(*totals)
        self._mark_in_step()

    def catalog_or(self, fallback: DataFrame) -> DataFrame:
        """Return the catalog to join new ratings to: the stored one if any, else ``fallback``."""
        self._require_settled()
        is_stored = CATALOG_STAGING.exists(self.spark, self.root)
        return CATALOG_STAGING.read(self.spark, self.root) if is_stored else fallback

    def append(self, batch: Staging, label: str, fact: Table = FACT) -> None:
        """Append ratings to staging and reviews to the fact table, idempotently per ``label``."""
        RATINGS_STAGING.append_once(batch.ratings, self.root, label)
        fact.append_once(review_fact(batch), self.root, label)

    def catch_up(self) -> tuple[RatingAggregates, list[str]]:
        """Replay staged appends missing from the fact table; return current totals and all labels."""
        spark, root = self.spark, self.root
        append_labels = RATINGS_STAGING.appends(spark, root)
        unmerged = sorted(
            set(append_labels) - set(_TOTALS_BY_ASIN.appends(spark, self._folder))
        )
        RATINGS_STAGING.finish_appends(spark, root, unmerged)
        catalog = CATALOG_STAGING.read(spark, root)

        def read_appends(*labels: str) -> Staging:
            return Staging(RATINGS_STAGING.read_appended(spark, root, labels), catalog)

        fact_labels = set(FACT.appends(spark, root))
        FACT.finish_appends(spark, root, fact_labels.intersection(unmerged))
        for label in set(unmerged) - fact_labels:
            FACT.append_once(review_fact(read_appends(label)), root, label)
        totals = self._read_totals(self._folder)
        return (
            combine_totals(totals, compute_totals(read_appends(*unmerged)))
            if unmerged
            else totals
        ), append_labels

    def change_once(
        self, change: str, prepare: Callable[[], None], apply: Callable[[], None]
    ) -> None:
        """Apply a change idempotently, resuming it if a previous run was interrupted.

        ``prepare`` writes everything that depends on the old state to the ``work`` directory.
        ``apply`` then updates the live tables from that directory alone, using idempotent steps.
        """
        if files.exists(self.spark, f"{self.folder_of(change)}/_APPLIED"):
            return
        if self.stopped_change() != change:
            self._require_settled()
            prepare()
            sequence_number = len(
                files.list_entry_names(self.spark, f"{self._folder}/begun")
            )
            files.mark(
                self.spark, f"{self._folder}/begun/{sequence_number:010d}-{change}"
            )
        apply()
        self._mark_in_step()
        files.mark(self.spark, f"{self.folder_of(change)}/_APPLIED")

    def stopped_change(self) -> str | None:
        """Return the ID of the change whose apply phase started but has not finished, if any."""
        latest_marker = files.max_file_name(self.spark, f"{self._folder}/begun/[0-9]*")
        if latest_marker is None:
            return None
        change = latest_marker.partition("-")[2]
        return (
            None
            if files.exists(self.spark, f"{self.folder_of(change)}/_APPLIED")
            else change
        )

    def folder_of(self, change: str) -> str:
        """Return the directory that stores a change's report data."""
        return f"{self._folder}/changes/{validate_commit_label(change)}"

    def prepare_totals(
        self, totals: RatingAggregates, append_labels: Sequence[str]
    ) -> None:
        """Write the post-change totals to the work directory."""
        self._write_totals(totals, self.work, append_labels)

    def apply_totals(self) -> None:
        """Publish the prepared totals and rebuild the dimensions without scanning the ratings."""
        totals = self._read_totals(self.work)
        staging = read_staging(self.spark, self.root)
        self._write_totals(
            totals, self._folder, _TOTALS_BY_ASIN.appends(self.spark, self.work)
        )
        store_tables(
            Staging(staging.ratings, staging.catalog, totals), self.root, DIMENSIONS
        )

    def _in_step_marks(self) -> list[str]:
        """Return a sync marker path for each table the totals depend on, to detect overwrites."""
        tables = (RATINGS_STAGING, CATALOG_STAGING, FACT)
        return [f"{table.path(self.root)}/_IN_STEP" for table in tables]

    def _mark_in_step(self) -> None:
        for marker in self._in_step_marks():
            files.mark(self.spark, marker)

    def _require_settled(self) -> None:
        if change := self.stopped_change():
            raise RuntimeError(f"{change} was stopped midway; rerun it first")

    def _read_totals(self, folder: str) -> RatingAggregates:
        return RatingAggregates(
            _TOTALS_BY_ASIN.read(self.spark, folder),
            _TOTALS_BY_USER.read(self.spark, folder),
        )

    def _write_totals(
        self, totals: RatingAggregates, folder: str, append_labels: Sequence[str]
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: _TOTALS_BY_ASIN.write(totals.by_asin, folder, append_labels),
            lambda: _TOTALS_BY_USER.write(totals.by_user, folder),
        )
