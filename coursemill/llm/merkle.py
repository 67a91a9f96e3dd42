"""Build Merkle trees of any size, with an inclusion proof for each leaf, using only Spark SQL.

Leaves are split into aligned *partitions*, each a complete subtree that fits in one row. The upper levels are built
with a butterfly all-reduce. In round r, the `fanout` partitions whose indices differ only in digit r exchange their
current roots, and each computes the common parent independently. After the last round every partition has the tree's
root and all siblings on its path to it, which avoids both a top-down pass and hot keys.

Digests are lowercase hex SHA-256, and a parent hashes its children's concatenated digests. A level's last sibling group
may be incomplete, even a single node. A proof lists the concatenated `left` and `right` siblings at each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div
from coursemill.operators.ranking import number_rows_by_range
from coursemill.sources.scratch import materialize, materialize_and_measure

_PARTITION_KEY = ["tree", "partition"]
_POSITION_COLUMNS = (*_PARTITION_KEY, "position", "tree_size")


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with up to `fanout` children per node. `max_partition_leaves` limits row size without affecting digests."""

    fanout: int = 2
    max_partition_leaves: int = 512

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= self.max_partition_leaves:
            raise ValueError(
                "fanout must be at least 2 and at most max_partition_leaves"
            )

    @property
    def local_spans(self) -> list[int]:
        """The number of leaves per node at each level whose siblings are in the same partition."""
        spans = (
            self.fanout**level
            for level in range(self.max_partition_leaves.bit_length())
        )
        return [
            span for span in spans if span * self.fanout <= self.max_partition_leaves
        ]

    @property
    def partition_leaves(self) -> int:
        return self.local_spans[-1] * self.fanout


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: digest(F.concat(step["left"], node, step["right"])),
    )


def build_trees(
    leaves: DataFrame, order_by: Sequence[str], shape: TreeShape
) -> tuple[DataFrame, DataFrame]:
    """Build a tree over the `leaf` values of each `tree`. `tree` must be non-null and `order_by` must have no ties.

    Returns the rows with their positions, and each tree's partitions with the `root` and their part of the `proof`.
    """
    numbered = number_rows_by_range(leaves, ["tree"], order_by)
    position = F.col("place") - 1
    position_exprs = (
        floor_div(position, shape.partition_leaves),
        position,
        F.col("group_size"),
    )
    indexed_leaves = numbered.select(
        *leaves.columns,
        *[
            column.alias(name)
            for name, column in zip(_POSITION_COLUMNS[1:], position_exprs)
        ]
    )
    indexed_leaves, metrics = materialize_and_measure(
        indexed_leaves, "leaves", largest=F.max("tree_size")
    )

    local_roots = _build_subtrees(
        indexed_leaves.select(*_POSITION_COLUMNS, "leaf"), shape
    ).withColumn("root", F.element_at("levels", -1)[0])
    partitions = _butterfly_merge(local_roots, shape, metrics["largest"] or 0)
    return indexed_leaves, materialize(partitions, "partitions")


def with_proofs(
    indexed_leaves: DataFrame, partitions: DataFrame, shape: TreeShape
) -> DataFrame:
    """Replace the position columns from `build_trees` with each row's full `proof` and its partition's other columns."""

    def build_proof_step(position: Column, span: Column, nodes: Column) -> Column:
        node_index = floor_div(position % shape.partition_leaves, span).cast("int")
        child_index = node_index % shape.fanout
        siblings = [
            F.get(nodes, node_index - child_index + offset)
            for offset in range(shape.fanout)
        ]
        left = [
            F.when(child_index > offset, node)
            for offset, node in enumerate(siblings[:-1])
        ]
        right = [
            F.when(child_index < offset, node)
            for offset, node in enumerate(siblings[1:], 1)
        ]
        return F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")
        )

    def add_local_proof(member: Column) -> Column:
        steps = F.transform(
            "spans",
            lambda span, level: build_proof_step(
                member["position"], span, F.get("levels", level)
            ),
        )
        return member.withField("local_proof", steps)

    shared_columns = [name for name in partitions.columns if name not in _PARTITION_KEY]
    rows = _build_subtrees(indexed_leaves, shape).join(partitions, _PARTITION_KEY)
    rows = rows.select(
        F.inline(F.transform("members", add_local_proof)), *shared_columns
    )
    return rows.withColumn("proof", F.concat("local_proof", "proof")).drop(
        "local_proof", "position"
    )


def _build_subtrees(indexed_leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per partition with its sorted `members` and its subtree's `levels`, from the leaves up."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)

        def hash_children(start: Column) -> Column:
            return digest(
                F.concat_ws(
                    "",
                    *[F.get(nodes, start + offset) for offset in range(shape.fanout)]
                )
            )

        return F.array_append(
            levels,
            F.transform(
                F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(shape.fanout)),
                hash_children,
            ),
        )

    member = F.struct(
        "position",
        *[name for name in indexed_leaves.columns if name not in _POSITION_COLUMNS]
    )
    # Small trees stop once one node remains. The last partition of a large tree is always hashed to full height.
    spans = F.filter(F.lit(shape.local_spans), lambda span: span < F.col("tree_size"))
    leaves = F.array("members.leaf").cast("array<array<string>>")
    return (
        indexed_leaves.groupBy(*_PARTITION_KEY)
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.max("tree_size").alias("tree_size"),
        )
        .withColumn("spans", spans)
        .withColumn("levels", F.aggregate("spans", leaves, append_parent_level))
    )


def _butterfly_merge(
    local_roots: DataFrame, shape: TreeShape, max_tree_size: int
) -> DataFrame:
    # Pad the indices to cover a power of the fanout, using placeholder partitions with null roots. They forward the
    # hashes they receive, so every partition has peers, even in a nearly empty subtree.
    n_partitions = floor_div(F.col("tree_size") - 1, shape.partition_leaves) + 1
    partitions = local_roots.withColumn(
        "copy", F.explode(F.lit(list(range(shape.fanout))))
    ).select(
        "tree",
        (F.col("partition") + F.col("copy") * n_partitions).alias("partition"),
        n_partitions.alias("count"),
        F.when(F.col("copy") == 0, F.col("root")).alias("root"),
        F.array().cast("array<struct<left string, right string>>").alias("proof"),
    )
    stride = 1
    while stride * shape.partition_leaves < max_tree_size:
        partitions = _exchange_roots(partitions, stride, shape.fanout)
        stride *= shape.fanout
    return partitions.filter("partition < count").drop("count")


def _exchange_roots(partitions: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly round among partitions `stride` apart. Trees that have reached their root are unchanged."""
    digit = floor_div(F.col("partition"), stride) % fanout
    peer_window = Window.partitionBy("tree", "first_partner").orderBy("partition")
    sibling_windows = {
        "left": peer_window.rowsBetween(1 - fanout, -1),
        "right": peer_window.rowsBetween(1, fanout - 1),
    }
    with_siblings = partitions.withColumn(
        "first_partner", F.col("partition") - digit * stride
    ).withColumns(
        {
            side: F.concat_ws("", F.collect_list("root").over(window))
            for side, window in sibling_windows.items()
        }
    )
    is_finished = F.col("count") <= stride
    children = F.concat_ws("", "left", "root", "right")
    root = F.when(is_finished, F.col("root")).when(children != "", digest(children))
    proof = F.when(is_finished, F.col("proof")).otherwise(
        F.array_append("proof", F.struct("left", "right"))
    )
    return with_siblings.select(
        *_PARTITION_KEY, "count", root.alias("root"), proof.alias("proof")
    )
