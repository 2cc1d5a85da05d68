"""Find the root of each node in a parent-child hierarchy of arbitrary depth.

A path runs from `node` to `root` over `hops` edges, and `next` is the next node to visit. Its
`status` is null while the path is still active.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import join_unique
from logweir.plans.scratch import materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
LOOPED = "looped"

_PATH_COLUMNS = ["node", "root", "next", "hops", "status"]


def _extend_paths(active: DataFrame, reachable: DataFrame) -> DataFrame:
    """Extend each active path with its next node's path, kept as `last_leg` if already resolved."""
    next_paths = reachable.select(
        F.col("node").alias("next"), F.struct(_PATH_COLUMNS).alias("ahead")
    )
    return join_unique(
        active.select(_PATH_COLUMNS), next_paths, "next", "left"
    ).selectExpr(
        "node",
        "coalesce(ahead.root, root) AS root",
        "ahead.next",
        "hops + zeroifnull(ahead.hops + 1) AS hops",
        f"if(ahead IS NULL, '{ORPHANED}', ahead.status) AS status",
        "if(ahead.status IS NULL, NULL, ahead) AS last_leg",
    )


def _get_reachable_paths(paths: DataFrame) -> DataFrame:
    """Return the paths an active path can join to: this iteration's and their final segments."""
    final_segments = (
        paths.filter("last_leg IS NOT NULL").select("last_leg.*").distinct()
    )
    return paths.select(_PATH_COLUMNS).union(final_segments)


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root`, `hops` and `status` of each node. `edges` must be unique on `node_col`.

    A path is 'rooted' if it ends at a node without a parent, and 'orphaned' if it ends at one
    whose parent is unknown. It is 'looped', with null root and hops, if it leads into a cycle.

    Uses pointer jumping: each iteration doubles the length of the active paths, so depth d takes
    about log2(d) joins, each proportional to the remaining paths. Every iteration resolves at
    least one path while any is resolvable, so once none is resolved, the rest lead into cycles.
    """
    initial_paths = edges.select(
        F.col(node_col).alias("node"),
        F.col(node_col).alias("root"),
        F.col(parent_col).alias("next"),
        F.lit(0).cast("bigint").alias("hops"),
        F.when(F.col(parent_col).isNull(), ROOTED).alias("status"),
    )
    is_active = F.col("status").isNull()
    reachable = materialize(initial_paths, "walks")
    resolved = reachable.filter(~is_active)
    active = reachable.filter(is_active)
    prev_count = None
    while (active_count := active.count()) not in (0, prev_count):
        extended = materialize(_extend_paths(active, reachable), "walks")
        resolved = resolved.union(extended.filter(~is_active).select(_PATH_COLUMNS))
        active = extended.filter(is_active)
        reachable = _get_reachable_paths(extended)
        prev_count = active_count

    cyclic = active.select("node", F.lit(LOOPED).alias("status"))
    paths = resolved.drop("next").unionByName(cyclic, allowMissingColumns=True)
    return paths.withColumnRenamed("node", node_col)
