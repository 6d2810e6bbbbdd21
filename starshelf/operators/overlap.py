"""Exact Jaccard similarity between items, each of which is a set of members.

Inputs are always distinct ``(item, member)`` rows. Only an item's hubs (high-degree members) are
collected into an array.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import spread_join, tiled_join
from starshelf.operators.ordering import number_rows, number_rows_within, top_per_group
from starshelf.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)
from starshelf.sources.sizes import repartition_by_keys, estimate_task_count

HUB_DEGREE = 2_000
TILE_SIZE = 500

_WHOLE_BASKET_TILES = 4
_PAIRS_PER_TASK = 2_000_000
_SHARED_HUB_COUNT_SQL = "array_size(array_intersect(hubs, other_hubs))"
_SIMILARITY_SQL = "shared / (size + other_size - shared) AS similarity"


def top_overlaps(
    memberships: DataFrame,
    limit: int,
    hub_degree: int = HUB_DEGREE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the most similar items for each item as ``(item, other, shared, similarity, pos)``.

    Pairs must share at least two members. A *hub*, a member of more than ``hub_degree`` items,
    would generate pairs among a large fraction of all items. Hubs are therefore excluded from pair
    generation, and each item carries an array of its hub IDs instead. ``hub_degree`` and
    ``tile_size`` affect only performance, never the result.
    """
    memberships = materialize(memberships)
    degrees = aggregate(memberships, ["member"], "count(*) AS degree")
    hubs = number_rows(
        degrees.filter(F.col("degree") > hub_degree), [F.desc("degree"), "member"]
    )

    with_hubs = spread_join(
        memberships, hubs.selectExpr("member", "pos AS hub"), "member", "left"
    )
    items = aggregate(
        with_hubs, ["item"], "count(*) AS size", "sort_array(collect_list(hub)) AS hubs"
    )
    # IDs increase with size, so pairs are keyed by the smaller item to avoid skew on popular ones.
    items = items.filter("size > 1").orderBy("size", "item")
    items = materialize(items.withColumn("id", F.monotonically_increasing_id()))

    pairs = _pairs_sharing_non_hub(
        with_hubs.filter("hub IS NULL"), items, hub_degree, tile_size
    )
    if not hubs.isEmpty():
        pairs = aggregate(
            union_all([pairs, _top_pairs_by_hubs(items, limit, tile_size)]),
            ["item", "size", "other", "other_size"],
            "max(shared) AS shared",
        )
    scored = pairs.selectExpr("item", "other", "shared", _SIMILARITY_SQL)
    return top_per_group(
        scored, ["item"], [F.desc("similarity"), F.desc("shared"), "other"], limit
    )


def similar_pairs(
    memberships: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all ``(item, other, shared, similarity)`` meeting ``threshold`` with ``item < other``.

    Uses prefix filtering (Chaudhuri et al., ICDE 2006): with members sorted by ascending frequency,
    two sets can meet the threshold only if their prefixes overlap. Very frequent members sort last,
    so they generate no candidates. Candidates are verified against the full sets.
    """
    memberships = materialize_if_large(memberships)
    degrees = aggregate(memberships, ["member"], "count(*) AS degree")
    ranked = number_rows_within(
        spread_join(memberships, degrees, "member"), ["item"], ["degree", "member"]
    ).filter(F.col("group_size") >= min_size)

    def meets_threshold(overlap_expr: str) -> str:
        return (
            f"{threshold.denominator} * {overlap_expr}"
            f" >= {threshold.numerator} * (size + other_size - {overlap_expr})"
        )

    # The suffix can be one member shorter than the minimum overlap required for any match.
    suffix_len = f"({threshold.numerator} * group_size - 1) DIV {threshold.denominator}"
    prefixes = materialize(
        ranked.filter(f"degree > 1 AND pos <= group_size - {suffix_len}")
    )
    prunable = _find_prunable_members(
        prefixes.filter(F.col("degree") > tile_size), threshold, tile_size
    )
    pruned, retained = (
        spread_join(prefixes, prunable, "member", how)
        for how in ("left_semi", "left_anti")
    )
    pruned_counts = materialize(aggregate(pruned, ["item"], "count(*) AS futile"))
    prefix_entries = spread_join(retained, pruned_counts, "item", "left").selectExpr(
        "member AS basket",
        f"struct(item AS id, group_size AS size, {suffix_len} AS skipped, nvl(futile, 0) AS futile)"
        " AS entry",
    )
    cooccurrences = _meetings(prefix_entries, tile_size).selectExpr(
        "one.id AS item",
        "one.size AS size",
        "two.id AS other",
        "two.size AS other_size",
        "greatest(one.skipped, two.skipped) + least(one.futile, two.futile) AS unseen",
    )
    pair_keys = ["item", "size", "other", "other_size"]
    upper_bounds = aggregate(
        cooccurrences, pair_keys, "count(*) + max(unseen) AS at_most"
    )
    candidates = materialize(
        upper_bounds.filter(meets_threshold("least(at_most, size, other_size)"))
    )

    shared_members = tiled_join(memberships, candidates, "item").join(
        memberships.withColumnRenamed("item", "other"), ["other", "member"], "left_semi"
    )
    verified = aggregate(shared_members, pair_keys, "count(*) AS shared").filter(
        meets_threshold("shared")
    )
    return verified.selectExpr("item", "other", "shared", _SIMILARITY_SQL)


def _find_prunable_members(
    prefixes: DataFrame, threshold: Fraction, degree_cutoff: int
) -> DataFrame:
    """Find high-degree members that generate many candidates but are not needed for any match.

    From the first member that two similar sets share, at least ``2t / (1 + t)`` of the smaller set
    remains. A member positioned later than that in all its sets is never the first shared member.
    """
    ratio = 2 * threshold / (1 + threshold)
    is_needed = f"{ratio.denominator} * (group_size - pos + 1) >= {ratio.numerator} * group_size"
    members = aggregate(
        prefixes, ["member"], "count(*) AS items", f"bool_or({is_needed}) AS needed"
    )
    return materialize(
        members.filter(f"items > {degree_cutoff:d} AND NOT needed").select("member")
    )


def _meetings(
    entries: DataFrame, tile_size: int, largest_basket: float = math.inf
) -> DataFrame:
    """Generate the ``(one, two)`` pairs of ``entry`` structs that co-occur in a ``basket``.

    Pairs have ``one.id < two.id``, and the lower ID is also returned as ``low_id``. Unless
    ``largest_basket`` is small, baskets are split into tiles of about ``tile_size`` entries, and
    each pair of tiles is a unit of work.
    """
    if largest_basket <= _WHOLE_BASKET_TILES * tile_size:
        return _generate_small_basket_pairs(entries)
    entries = materialize_if_large(entries)
    basket_sizes = aggregate(entries, ["basket"], "count(*) AS entries").filter(
        "entries > 1"
    )
    tiled = spread_join(entries, basket_sizes, "basket").selectExpr(
        "basket",
        "entry",
        f"pmod(xxhash64(entry.id), ceil(entries / {tile_size:d})) AS tile",
    )
    tiles = materialize_if_large(
        aggregate(tiled, ["basket", "tile"], "collect_list(entry) AS entries")
    )
    other_tiles = tiles.selectExpr("basket", "tile AS other_tile", "entries AS others")
    tile_pairs = tiles.selectExpr(
        "*", "explode(sequence(0L, tile)) AS other_tile"
    ).join(other_tiles, ["basket", "other_tile"])
    return (
        repartition_by_keys(tile_pairs, "basket", "tile", "other_tile")
        .selectExpr("tile != other_tile AS across", "others", "explode(entries) AS a")
        .selectExpr("across", "a", "explode(others) AS b")
        .filter("across OR a.id < b.id")
        .selectExpr("IF(a.id < b.id, a, b) AS one", "IF(a.id < b.id, b, a) AS two")
        .selectExpr("one.id AS low_id", "*")
    )


def _generate_small_basket_pairs(entries: DataFrame) -> DataFrame:
    """Generate pairs by shuffling each entry with arrays of the higher-ID entries in its basket.

    This is much cheaper than shuffling one row per pair. The output is partitioned by ``low_id``,
    so pairs can be counted without another shuffle.
    """
    fields = entries.schema["entry"].dataType.names
    sorted_entries_expr = "sort_array(collect_list(entry)) AS entries"
    grouped = aggregate(entries.repartition("basket"), ["basket"], sorted_entries_expr)
    baskets, metrics = materialize_with_metrics(
        grouped.filter("array_size(entries) > 1").select(
            *(f"entries.{name}" for name in fields)
        ),
        "nvl(sum(bigint(array_size(id)) * (array_size(id) - 1)), 0) DIV 2 AS meetings",
    )
    positions = baskets.selectExpr(
        "*", "explode(sequence(0, array_size(id) - 2)) AS place"
    )
    pair_arrays = positions.selectExpr(
        "id[place] AS low_id",
        f"struct({', '.join(f'{name}[place] AS {name}' for name in fields)}) AS one",
        *(f"slice({name}, place + 2, array_size({name})) AS {name}" for name in fields),
    )
    num_tasks = estimate_task_count(pair_arrays, metrics["meetings"], _PAIRS_PER_TASK)
    return pair_arrays.repartition(num_tasks, "low_id").selectExpr(
        "low_id", "one", f"explode(arrays_zip({', '.join(fields)})) AS two"
    )


def _pairs_sharing_non_hub(
    non_hub_rows: DataFrame, items: DataFrame, hub_degree: int, tile_size: int
) -> DataFrame:
    """Return pairs that share a non-hub member, in both directions. ``shared`` includes hubs."""
    # Items with disjoint bitmask sketches share no hub, which prunes most pairs cheaply.
    sketch_expr = "aggregate(hubs, 0L, (bits, hub) -> bits | shiftleft(1L, int(hub % 64))) AS sketch"
    sketches = items.selectExpr("item", f"struct(id, {sketch_expr}) AS entry")
    entries = spread_join(non_hub_rows, sketches, "item").selectExpr(
        "member AS basket", "entry"
    )
    cooccurrences = _meetings(entries, tile_size, hub_degree).selectExpr(
        "low_id AS id",
        "two.id AS other_id",
        "one.sketch & two.sketch != 0 AS may_share_hub",
    )
    counts = aggregate(
        cooccurrences,
        ["id", "other_id"],
        "count(*) AS shared",
        "max(may_share_hub) AS may_share_hub",
    )
    pairs = materialize(counts.filter("shared > 1 OR may_share_hub"))
    other_items = items.toDF("other", "other_size", "other_hubs", "other_id")
    pairs = spread_join(spread_join(pairs, items, "id"), other_items, "other_id")
    pairs = pairs.withColumn("shared", F.expr(f"shared + {_SHARED_HUB_COUNT_SQL}"))
    return pairs.filter("shared > 1").selectExpr(
        "shared",
        "stack(2, item, size, other, other_size, other, other_size, item, size)"
        " AS (item, size, other, other_size)",
    )


def _top_pairs_by_hubs(items: DataFrame, limit: int, tile_size: int) -> DataFrame:
    """Return the top candidates for each item, counting only shared hubs.

    Among candidates that share the same number of hubs with an item, the smallest are the most
    similar. Hub sets are therefore matched instead of items, and each contributes only its
    smallest items.
    """
    items = items.filter("array_size(hubs) > 1")
    hub_sets = materialize(aggregate(items, ["hubs"], "min(id) AS hub_set"))
    items = spread_join(items, hub_sets, "hubs")
    # Sets sharing two hubs are still paired after each drops its first (highest-degree) hub.
    entries = hub_sets.selectExpr(
        "explode(slice(hubs, 2, array_size(hubs))) AS basket",
        "struct(hub_set AS id) AS entry",
    )
    symmetric_expr = "stack(2, one.id, two.id, two.id, one.id) AS (hub_set, other_set)"
    set_pairs = (
        _meetings(entries, tile_size)
        .select("one", "two")
        .distinct()
        .selectExpr(symmetric_expr)
    )
    matches = union_all(
        [set_pairs, hub_sets.selectExpr("hub_set", "hub_set AS other_set")]
    )
    matches = spread_join(
        spread_join(matches, hub_sets, "hub_set"),
        hub_sets.toDF("other_hubs", "other_set"),
        "other_set",
    ).selectExpr("hub_set", "other_set", f"bigint({_SHARED_HUB_COUNT_SQL}) AS shared")

    def keep_smallest(df: DataFrame, *keys: str) -> DataFrame:
        return top_per_group(df, keys, ["other_size", "other"], limit + 1).drop("pos")

    other_items = items.selectExpr(
        "hub_set AS other_set", "item AS other", "size AS other_size"
    )
    candidates = spread_join(
        matches.filter("shared > 1"),
        keep_smallest(other_items, "other_set"),
        "other_set",
    )
    top_candidates = materialize(keep_smallest(candidates, "hub_set", "shared"))
    pairs = spread_join(items, top_candidates, "hub_set").filter("item != other")
    return pairs.select("item", "size", "other", "other_size", "shared")
