"""A forest of Merkle trees whose nodes are labelled by the range of leaf ranks they cover.

A node covers the half-open interval [``low``, ``high``), so it is an ancestor of another node if
and only if its interval contains the other's. Intervals on each level have the same width, which
turns the containment test into an equi-join on a bucket. A child's siblings cover the rest of its
parent's interval.

Each level takes one aggregation bottom-up and one join top-down. No grouping or join key has more
than ``fanout`` rows, regardless of tree size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.llm.tables import build_lookup

_NODE_COLUMNS = ("tree", "size", "low", "high", "digest")


def sha256_concat(*cols: Column) -> Column:
    """Return the SHA-256 of the concatenated columns as lowercase hex."""
    return F.sha2(F.concat(*cols), 256)


def empty_proof() -> Column:
    """Return a root's empty proof. Other proofs have a step of left/right siblings per level."""
    return F.array().cast("array<struct<left: string, right: string>>")


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    leaf_col = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof,
        leaf_col,
        lambda acc, step: sha256_concat(step["left"], acc, step["right"]),
    )


def _is_root() -> Column:
    return F.col("high") - F.col("low") == F.col("size")


def _bucket(width: int) -> Column:
    return F.expr(f"low div {width}L").alias("bucket")


def _concat_digests_in_range(nodes: Column, low: Column, high: Column) -> Column:
    in_range = F.filter(
        nodes, lambda node: (node["low"] >= low) & (node["high"] <= high)
    )
    return F.array_join(in_range["digest"], "")


def _build_parents(nodes: DataFrame, width: int) -> DataFrame:
    children = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
    return (
        nodes.filter(~_is_root())
        .groupBy("tree", "size", _bucket(width))
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            children.alias("children"),
        )
        .withColumn("digest", sha256_concat(F.array_join("children.digest", "")))
        .select(*_NODE_COLUMNS, "children")
    )


def _extend_proofs(parents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Build each node's proof by prepending its sibling digests to its parent's proof."""
    parent_struct = F.struct("low", "high", "children", "top", "proof").alias("parent")
    parent = F.col("parent")
    low = F.col("low")
    high = F.col("high")
    step = F.struct(
        _concat_digests_in_range(parent["children"], parent["low"], low).alias("left"),
        _concat_digests_in_range(parent["children"], high, parent["high"]).alias(
            "right"
        ),
    )
    proof = F.array_prepend(parent["proof"], step)
    return (
        nodes.select("*", _bucket(width))
        .join(
            parents.select("tree", _bucket(width), parent_struct).hint("merge"),
            ["tree", "bucket"],
        )
        .filter((parent["low"] <= low) & (high <= parent["high"]))
        .select(*nodes.columns, parent["top"].alias("top"), proof.alias("proof"))
    )


def find_mismatches(stored: DataFrame, expected: DataFrame, level: int) -> DataFrame:
    """Return ``level``, tree, low, high and ``fault`` for nodes that differ from ``expected``.

    Only the columns of ``expected`` are compared. A node is 'missing' if expected but not stored,
    'unfounded' if stored but not expected, and 'altered' if its values differ or it is duplicated.
    """
    row_hash = F.sha2(F.to_json(F.struct(*expected.columns)), 256).alias("content")
    sides = (
        nodes.select("tree", "low", "high", row_hash, F.lit(sign).alias("sign"))
        for nodes, sign in ((stored, 1), (expected, -1))
    )
    fault_sql = """CASE WHEN max(sign) < 0 THEN 'missing' WHEN min(sign) > 0 THEN 'unfounded'
        WHEN count(*) > 2 OR min(content) != max(content) THEN 'altered' END AS fault"""
    return (
        reduce(DataFrame.union, sides)
        .groupBy("tree", "low", "high")
        .agg(F.expr(fault_sql))
        .filter("fault IS NOT NULL")
        .select(F.lit(level).alias("level"), "*")
    )


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees as one DataFrame per level, leaves first. Each tree ends at its root's level."""

    levels: list[DataFrame]
    fanout: int

    @classmethod
    def grow(cls, leaves: DataFrame, max_tree_size: int, fanout: int) -> "MerkleForest":
        """Build the forest by hashing each group of ``fanout`` consecutive nodes into a parent.

        The last group is hashed even if it is incomplete. ``leaves`` has ``tree``, that tree's
        ``size``, a zero-based ``rank`` and ``digest``; extra columns are kept on the leaf level. No
        tree may have more than ``max_tree_size`` leaves.
        """
        levels = [
            leaves.withColumnRenamed("rank", "low").withColumn("high", F.col("low") + 1)
        ]
        while fanout ** (len(levels) - 1) < max_tree_size:
            levels.append(
                materialize(_build_parents(levels[-1], fanout ** len(levels)))
            )
        return cls(levels, fanout)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``. A single leaf is its own root."""
        roots_by_level = (
            nodes.filter(_is_root()).select("tree", "digest") for nodes in self.levels
        )
        return reduce(DataFrame.union, roots_by_level)

    def proofs(self, root_proofs: DataFrame | None = None) -> DataFrame:
        """Return the leaves with their tree's root as ``top`` and their leaf-to-root ``proof``.

        ``root_proofs`` has one ``proof`` per ``tree``, which is appended to the proofs of that
        tree's leaves. Proofs are built top-down, so they are only shuffled as far as the leaves'
        parents.
        """
        with_proofs = None
        for level, nodes in reversed(list(enumerate(self.levels))):
            roots = nodes.filter(_is_root()).withColumn("top", F.col("digest"))
            if root_proofs is None:
                roots = roots.withColumn("proof", empty_proof())
            else:
                roots = roots.join(root_proofs.hint("merge"), "tree")
            if with_proofs is not None:
                roots = roots.unionByName(
                    _extend_proofs(with_proofs, nodes, self.fanout ** (level + 1))
                )
            with_proofs = roots
        return with_proofs

    def leaves_apart(self, other: "MerkleForest") -> DataFrame:
        """Return leaves outside any shared subtree, with ``sign`` 1 (``self``) or -1 (``other``).

        Both forests are traversed top-down, pruning nodes with the same interval and digest in
        each, so shuffle size scales with the number of differences. Trees within one forest must
        not share a leaf.
        """
        if self.fanout != other.fanout:
            raise ValueError("forests with different fanouts cannot be compared")
        differing = None
        for level in reversed(range(max(len(self.levels), len(other.levels)))):
            sides = (
                forest.levels[level].withColumn("sign", F.lit(sign).cast("long"))
                for forest, sign in ((self, 1), (other, -1))
                if level < len(forest.levels)
            )
            nodes = reduce(DataFrame.unionByName, sides)
            nodes = nodes.select("*", _bucket(self.fanout ** (level + 1)))
            frontier = nodes.filter(_is_root())
            if differing is not None:
                frontier = frontier.union(
                    differing.join(nodes, ["sign", "tree", "bucket"], "semi")
                )
            if level:
                differing = build_lookup(
                    frontier.groupBy("low", "high", "digest")
                    .agg(F.sum("sign").alias("sign"), F.min("tree").alias("tree"))
                    .filter("sign != 0")
                    .select("sign", "tree", _bucket(self.fanout**level))
                )
        return frontier.drop("bucket")

    def faults(self) -> DataFrame:
        """Recompute each level from its children and return mismatches with the stored nodes."""
        stored = [*self.levels[1:], None]
        mismatches = []
        for level, (children, parents) in enumerate(zip(self.levels, stored), 1):
            expected = _build_parents(children, self.fanout**level)
            mismatches.append(
                find_mismatches(
                    expected.limit(0) if parents is None else parents, expected, level
                )
            )
        return reduce(DataFrame.union, mismatches)

    def write(self, folder: str) -> None:
        for level, nodes in enumerate(self.levels):
            nodes.write.parquet(f"{folder}/level_{level}")

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, num_levels: int, fanout: int
    ) -> "MerkleForest":
        return cls(
            [spark.read.parquet(f"{folder}/level_{n}") for n in range(num_levels)],
            fanout,
        )
