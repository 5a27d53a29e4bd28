"""Select the highest-scoring root-to-leaf paths of reply trees by pointer jumping.

Each self-join doubles the distance from a message to its known ancestor, so depth n takes log n
joins. These carry only ids and sums, and no thread is collected in one task, whatever its size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.operators.dedup import first_per_key, top_n_per_key
from bankstrata.operators.joins import exclude_known_keys
from bankstrata.operators.ranking import number_rows
from bankstrata.sources.scratch import materialize

MESSAGE_KEY = ["tree", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert each distinct `conv_id` and `turn` to a message whose parent is the previous turn.

    Null turns sort last.
    """
    order = [F.asc_nulls_last("conv_id"), F.asc_nulls_last("turn")]
    numbered = number_rows(
        turns.select("conv_id", "turn").distinct(), order, "message_id"
    )
    # A first turn's parent id lies outside its conversation, which makes it a root.
    return numbered.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def select_best_branches(
    messages: DataFrame, branches: int = 1, content: Sequence[str] = ("role", "text")
) -> DataFrame:
    """Return the messages on each conversation's top `branches` root-to-leaf paths.

    `messages` has `conv_id`, `message_id`, `parent_id`, `score` and the `content` columns. Paths
    are ranked by total score, then by length, then by smallest leaf id. Returns `conv_id`,
    `branch` (1-based), `branch_score`, `position` (0-based), `message_id` and the `content`.

    A message whose parent is null or not in its conversation is a root. A null or NaN score counts
    as 0, and null `conv_id` values form one conversation. Rows with the same message id are
    deduplicated deterministically. Messages with a null id, and those in or descended from a
    cycle, are unreachable from a root and are dropped.
    """
    normalized = messages.filter("message_id IS NOT NULL").select(
        F.struct("conv_id").alias("tree"),
        "message_id",
        "parent_id",
        F.expr("coalesce(nanvl(double(score), 0), 0)").alias("score"),
        *content,
    )
    dedup_order = [F.desc("score"), "parent_id"]
    edges = first_per_key(normalized.drop(*content), MESSAGE_KEY, dedup_order)
    levels = _build_ancestor_levels(
        edges.selectExpr(*MESSAGE_KEY, "parent_id AS above", "score", "1L AS length")
    )
    parents = levels[0].selectExpr("tree", "above AS message_id")
    leaf_paths = exclude_known_keys(_get_root_paths(levels), parents, MESSAGE_KEY)
    rank_order = [F.desc("score"), F.desc("length"), "message_id"]
    leaves = top_n_per_key(
        leaf_paths, ["tree"], rank_order, branches, "branch"
    ).selectExpr(
        *MESSAGE_KEY, "branch", "score AS branch_score", "length - 1 AS position"
    )
    deduplicated = first_per_key(normalized, MESSAGE_KEY, [*dedup_order, *content])
    return (
        _with_ancestors(leaves, levels)
        .join(deduplicated, MESSAGE_KEY)
        .select(
            "tree.conv_id", "branch", "branch_score", "position", "message_id", *content
        )
    )


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build jump tables: level k maps unresolved messages to their 2**k-th ancestor, `above`.

    `score` and `length` cover the path up to but excluding that ancestor. Once `above` is null they
    cover the full path, and the message is omitted from later levels.
    """
    levels = [materialize(edges)]
    unresolved_count = None
    while True:
        unresolved = levels[-1].filter("above IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each iteration resolves at least one message, unless all remaining ones lead to cycles.
        if unresolved_count in (0, previous_count):
            return levels
        ancestors = unresolved.union(_get_root_paths(levels)).selectExpr(
            "tree", "message_id AS above", "struct(above, score, length) AS upper"
        )
        next_level = unresolved.join(ancestors, ["tree", "above"], "left").selectExpr(
            *MESSAGE_KEY,
            "upper.above AS above",
            "score + coalesce(upper.score, 0) AS score",
            "length + coalesce(upper.length, 0) AS length",
        )
        levels.append(materialize(next_level))


def _get_root_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("above IS NULL")


def _with_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return each leaf and its ancestors.

    Every distance is a unique sum of powers of two, so no ancestor is emitted twice for a leaf.
    """
    path_nodes = leaves
    for power in reversed(range(len(levels) - 1)):
        stride = 2**power
        node_and_ancestor = F.array(
            F.struct("message_id", "position"),
            F.expr(f"struct(above AS message_id, position - {stride} AS position)"),
        )
        path_nodes = (
            path_nodes.join(
                levels[power].select(*MESSAGE_KEY, "above"), MESSAGE_KEY, "left"
            )
            .select("tree", "branch", "branch_score", F.inline(node_and_ancestor))
            .filter("position >= 0")
        )
    return path_nodes
