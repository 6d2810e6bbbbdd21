"""Mix sources to target weights by allocating token budgets over a domain-language-source tree.

Each node splits its budget among its children by weight. A child with too few tokens contributes
all of them, and the shortfall is redistributed among its siblings, again by weight. Only what they
cannot cover is passed on to the ancestors' siblings. Each leaf then samples its documents in
epochs, with a different seeded order per epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.frames import as_column, stored, with_computed
from starshelf.operators.frames import (
    aggregate,
    unique_column_name,
    with_global_aggregates,
)
from starshelf.operators.joins import skew_join
from starshelf.sources.scratch import release

LEVELS = ("domain", "lang", "source")
ANY = "*"


@dataclass(frozen=True)
class MixRecipe:
    """Target weights and size of a data mix.

    Attributes:
        weights: each node's weight relative to its siblings, keyed by its path from the root, such
            as ``("web", "en")``. ``ANY`` is a wildcard; the matching path with the fewest wildcards
            takes precedence.
        default_weight: the weight of unlisted nodes. A weight of 0 excludes a subtree.
        total_tokens: the size of the mix; defaults to ``corpus_share`` times the corpus size.
        max_epochs: the maximum number of times a document may be used.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.total_tokens or 0, self.corpus_share, self.max_epochs)
        if min(*self.weights.values(), self.default_weight, *sizes) < 0:
            raise ValueError("weights and sizes cannot be negative")

    def weight_at(self, depth: int) -> Column:
        """Return the node weight for the first ``depth`` elements of the ``path`` column."""
        configured_paths = [path for path in self.weights if len(path) == depth]
        cases = []
        for path in sorted(configured_paths, key=lambda path: path.count(ANY)):
            is_match = F.lit(True)
            for level, name in enumerate(path):
                if name != ANY:
                    is_match &= F.col("path")[level].eqNullSafe(name)
            cases.append(F.when(is_match, float(self.weights[path])))
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a cheap approximation of the token count."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    recipe: MixRecipe,
    tokens_col: str | Column,
    levels: Sequence[str | Column] = LEVELS,
    key_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the mix, with one row per document for each zero-based ``epoch`` that samples it.

    A leaf's last epoch ends at the document boundary nearest its budget, so documents are never
    split and the leaf is off by at most half a document. Documents are ordered by a hash of the
    seed, the epoch and ``key_cols``; rows with the same key are included or excluded together.
    Nulls in ``levels`` and ``key_cols`` are treated as ordinary values. Documents without a
    positive ``tokens_col`` value are never sampled. If the corpus is too small, all of it is used
    ``max_epochs`` times. All columns are preserved except ``epoch``, which is replaced. Texts are
    never sorted.
    """
    metadata_struct = F.struct(
        F.array(*(as_column(level).cast("string") for level in levels)).alias("path"),
        as_column(tokens_col).cast("bigint").alias("tokens"),
        F.xxhash64(*key_cols).alias("identity"),
    )
    doc_metadata = stored(
        docs.select(F.inline(F.array(metadata_struct))).filter("tokens > 0")
    )
    budgets = stored(allocate_leaf_budgets(doc_metadata, recipe, len(levels)))
    cutoffs = stored(_compute_epoch_cutoffs(doc_metadata, budgets, recipe.seed))
    release(doc_metadata, budgets)

    meta_col, leaf_col, cutoff_col = (
        unique_column_name(name, docs) for name in ("card", "leaf", "stop")
    )
    eligible_docs = with_computed(docs, meta_col, metadata_struct).filter(
        f"{meta_col}.tokens > 0"
    )
    cutoffs = cutoffs.select(
        F.col("path").alias(leaf_col), F.struct("epochs", "last_turn").alias(cutoff_col)
    )
    joined = skew_join(
        eligible_docs.withColumn(leaf_col, F.col(meta_col)["path"]), cutoffs, leaf_col
    )
    epochs = F.col(cutoff_col)["epochs"]
    in_last_epoch = (
        _shuffle_key(recipe.seed, epochs, F.col(meta_col)["identity"])
        <= F.col(cutoff_col)["last_turn"]
    )
    n_copies = epochs + F.when(in_last_epoch, 1).otherwise(0)
    mixed = joined.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    return mixed.drop(meta_col, leaf_col, cutoff_col)


def allocate_leaf_budgets(
    doc_metadata: DataFrame, recipe: MixRecipe, depth: int
) -> DataFrame:
    """Return ``(path, documents, tokens, budget)`` per leaf from per-document ``(path, tokens)``."""
    leaves = stored(
        aggregate(
            doc_metadata, ["path"], "count(*) AS documents", "sum(tokens) AS tokens"
        )
    )
    eligible_leaves = leaves
    for level in range(1, depth + 1):
        eligible_leaves = eligible_leaves.filter(recipe.weight_at(level) > 0)
    total = recipe.total_tokens
    root_budget = (
        f"sum(tokens) * {recipe.corpus_share}" if total is None else f"max({total:d})"
    )

    budgets = None
    for level in range(1, depth + 1):
        nodes = eligible_leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("supply")
        )
        nodes = nodes.withColumns(
            {"weight": recipe.weight_at(level), "parent": F.slice("path", 1, level - 1)}
        )
        if budgets is None:
            nodes = with_global_aggregates(nodes, leaves, shared=root_budget)
        else:
            nodes = nodes.join(budgets.toDF("parent", "shared"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("bigint")
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate equal tokens per unit of weight to all siblings, capped at each one's supply.

    Siblings are exhausted in order of supply per weight. For each node, assuming all earlier
    siblings are exhausted gives a candidate rate for the rest. The actual rate is the maximum.
    """
    window_spec = "PARTITION BY parent ORDER BY supply / weight {0}, path {0}"
    preceding_supply = f"sum(supply) OVER ({window_spec.format('ASC')}) - supply"
    remaining_weight = f"sum(weight) OVER ({window_spec.format('DESC')})"
    rates = nodes.selectExpr(
        "*", f"(shared - ({preceding_supply})) / {remaining_weight} AS rate"
    )
    return rates.selectExpr(
        "path", "least(supply, weight * max(rate) OVER (PARTITION BY parent)) AS budget"
    )


def _shuffle_key(seed: int, epoch: Column, doc_hash: Column) -> Column:
    """Return a non-negative sort key that orders a leaf's documents within an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_hash), 1)


def _compute_epoch_cutoffs(
    doc_metadata: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's full ``epochs`` and the cutoff key ``last_turn`` of any partial epoch.

    A leaf with n documents is split into sqrt(n) buckets by shuffle key range. Per-bucket token
    totals identify the bucket in which the budget is reached, and only that bucket is sorted.
    """
    epoch_plans = budgets.selectExpr(
        "path",
        "int(budget DIV tokens) AS epochs",
        "budget % tokens AS wanted",
        f"{2**63 - 1} DIV ceil(sqrt(documents)) AS range_width",
    )
    bucketed_docs = (
        skew_join(doc_metadata, epoch_plans.filter("wanted > 0"), "path")
        .withColumn("turn", _shuffle_key(seed, F.col("epochs"), F.col("identity")))
        .selectExpr(
            "path", "wanted", "turn DIV range_width AS turn_range", "turn", "tokens"
        )
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Find where each leaf's running total reaches ``wanted``, and the tokens needed there."""
        totals = aggregate(df, ["path", "wanted", order_col], "sum(tokens) AS tokens")
        prior_tokens = (
            f"sum(tokens) OVER (PARTITION BY path ORDER BY {order_col}) - tokens"
        )
        remaining = totals.selectExpr(
            "path", order_col, "tokens", f"wanted - ({prior_tokens}) AS wanted"
        )
        return remaining.filter("wanted BETWEEN 1 AND tokens")

    cutoff_buckets = find_cutoff(bucketed_docs, "turn_range").drop("tokens")
    candidates = skew_join(
        bucketed_docs.drop("wanted"), cutoff_buckets, ["path", "turn_range"]
    )
    cutoffs = find_cutoff(candidates, "turn").selectExpr(
        "path", "IF(2 * wanted >= tokens, turn, turn - 1) AS last_turn"
    )
    return epoch_plans.join(cutoffs, "path", "left")
