"""Merkle manifest of a corpus: a single root digest and a short inclusion proof per document.

Each source has its own tree of documents, and the roots of those trees (the subroots) are the
leaves of a top-level tree. Changing one source therefore leaves the other subroots unchanged.
Document text is read once and never shuffled.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics
from shopspan.llm.merkle_forest import MerkleForest, root_from_proof, sha256_concat
from shopspan.llm.tables import build_lookup
from shopspan.operators.numbering import with_sorted_rank
from shopspan.sources import files
from shopspan.sources.publishing import current, publish

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest() -> Column:
    """Hash a row's ``LEAF_FIELDS``, each encoded as '<byte length>:<value>', or '-' if null."""
    values = (F.col(name).cast("string") for name in LEAF_FIELDS)
    encoded = (F.concat(F.octet_length(value), F.lit(":"), value) for value in values)
    return sha256_concat(*(F.coalesce(field, F.lit("-")) for field in encoded))


def build_leaves(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        leaf_digest().alias("digest"),
    )


@dataclass(frozen=True)
class Manifest:
    """A corpus's ``root`` digest, per-source trees (``sources``) and top-level tree (``crown``).

    ``root`` is None for an empty corpus.
    """

    root: str | None
    sources: MerkleForest
    crown: MerkleForest

    @classmethod
    def build(cls, docs: DataFrame, fanout: int = FANOUT) -> "Manifest":
        """Build a manifest with one leaf per row of ``docs``, hashed with ``leaf_digest``.

        Sources are sorted by their UTF-8 bytes, and leaves by doc_id within each source. In both
        cases null sorts first and is treated as a regular value, distinct from the empty string.
        Rows with the same id are sorted by digest, and each duplicate row gets its own leaf. Text
        is never truncated. Other columns, partitioning and row order do not affect the result.
        """
        if fanout < 2:
            raise ValueError("fanout must be 2 or more")
        return cls._of_leaves(build_leaves(docs), fanout)

    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> "Manifest":
        """Return a new manifest with ``docs`` upserted by doc_id.

        ``removed`` holds the doc_id of any other rows to delete. Ids are matched null-safely. The
        result equals running ``build`` on the full corpus, but only the text in ``docs`` is read.
        """
        new_leaves = materialize(build_leaves(docs))
        stale_ids = new_leaves.select("doc_id")
        if removed is not None:
            stale_ids = stale_ids.union(removed.select(F.col("doc_id").cast("long")))
        stored = self.sources.levels[0].select(new_leaves.columns)
        retained = build_lookup(stale_ids.distinct()).join(
            stored, ["doc_id"], "anti", null_safe=True
        )
        return self._of_leaves(retained.union(new_leaves), self.sources.fanout)

    @classmethod
    def _of_leaves(cls, leaves: DataFrame, fanout: int) -> "Manifest":
        leaves = materialize(leaves)
        # The last sort key only spreads out duplicate rows; their relative order does not matter.
        sort_keys = ("source", "doc_id", "digest", "copy")
        leaves = leaves.withColumn("copy", F.monotonically_increasing_id())
        leaves = with_sorted_rank(leaves, "rank", *sort_keys)
        source_ranges, metrics = materialize_with_metrics(
            leaves.groupBy("source").agg(
                F.min("rank").alias("first"), F.count("*").alias("size")
            ),
            count=F.count("*"),
            largest=F.coalesce(F.max("size"), F.lit(0)),
        )
        tree_lookup = build_lookup(with_sorted_rank(source_ranges, "tree", "source"))
        leaves = tree_lookup.join(
            leaves, ["source"], "inner", null_safe=True
        ).selectExpr(
            "tree", "size", "rank - first AS rank", "digest", "doc_id", "source"
        )
        sources = MerkleForest.grow(materialize(leaves), metrics["largest"], fanout)
        subroots = sources.roots().selectExpr(
            "0L AS tree", f"{metrics['count']}L AS size", "tree AS rank", "digest"
        )
        top_tree = MerkleForest.grow(materialize(subroots), metrics["count"], fanout)
        root_row = top_tree.levels[-1].first()
        return cls(root_row and root_row.digest, sources, top_tree)

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its number of ``documents`` and its ``subroot``."""
        tree_sources = (
            self.sources.levels[0].filter("low = 0").select("tree", "source", "size")
        )
        source_roots = tree_sources.join(self.sources.roots(), "tree")
        return source_roots.selectExpr(
            "source", "size AS documents", "digest AS subroot"
        )

    def proofs(self, excerpt: DataFrame | None = None) -> DataFrame:
        """Return doc_id, source, leaf, subroot, root and the inclusion ``proof`` per document.

        If ``excerpt`` is given, return only the manifest's documents that appear in it unchanged.
        """
        leaves = self.sources.levels[0]
        if excerpt is not None:
            excerpt_digests = build_lookup(
                build_leaves(excerpt).select("digest").distinct()
            )
            leaves = excerpt_digests.join(leaves, ["digest"], "semi")
        return self._with_proofs(leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` plus ``folded_root``, the root recomputed from each row in ``docs``.

        A document is ``verified`` if that equals the manifest's root. Unchanged documents are
        matched by digest; the rest fall back to the unmatched row with the same id and the smallest
        digest. If there is none, ``folded_root`` is null. Use ``unlisted`` to find rows that are
        not in the manifest.
        """
        actual = build_lookup(build_leaves(docs).select("doc_id", "digest").distinct())
        stored = self.sources.levels[0]
        unchanged = actual.join(stored, ["digest"], "semi").withColumn(
            "found", F.col("digest")
        )
        unmatched = actual.table.join(
            stored.select("digest").distinct(), "digest", "anti"
        )
        fallbacks = build_lookup(
            unmatched.groupBy("doc_id").agg(F.min("digest").alias("found"))
        )
        changed = fallbacks.join(
            actual.join(stored, ["digest"], "anti"), ["doc_id"], null_safe=True
        )
        return (
            self._with_proofs(materialize(unchanged.unionByName(changed)), "found")
            .withColumn("folded_root", root_from_proof("found", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("found")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, source and leaf for the distinct new or changed rows in ``docs``."""
        stored_digests = self.sources.levels[0].select("digest").distinct()
        unmatched = build_leaves(docs).distinct().join(stored_digests, "digest", "anti")
        return unmatched.selectExpr("doc_id", "source", "digest AS leaf")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return doc_id, source and ``change`` ('added', 'removed' or 'changed') per difference.

        No text is read. A moved document is reported as removed from one source and added to the
        other. Gaining or losing a duplicate of a row counts as added or removed.
        """
        change_sql = """CASE WHEN min(copies) > 0 THEN 'added' WHEN max(copies) < 0 THEN 'removed'
            ELSE 'changed' END AS change"""
        return (
            self.sources.leaves_apart(previous.sources)
            .groupBy("doc_id", "source", "digest")
            .agg(F.sum("sign").alias("copies"))
            .filter("copies != 0")
            .groupBy("doc_id", "source")
            .agg(F.expr(change_sql))
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root_proofs = materialize(
            self.crown.proofs().selectExpr("low AS tree", "proof")
        )
        forest = MerkleForest([leaves, *self.sources.levels[1:]], self.sources.fanout)
        proofs = forest.proofs(root_proofs).withColumnsRenamed(
            {"digest": "leaf", "top": "subroot"}
        )
        root = F.lit(self.root).cast("string").alias("root")
        return proofs.select(
            "doc_id", "source", "leaf", "subroot", root, "proof", *extra_cols
        )

    def save(self, path: str) -> None:
        """Publish the root in ``manifest.json``, and every level of the trees as Parquet."""
        spark = self.crown.levels[0].sparkSession
        forests = {"sources": self.sources, "crown": self.crown}
        level_counts = {name: len(forest.levels) for name, forest in forests.items()}
        metadata = {
            "root": self.root,
            "fanout": self.crown.fanout,
            "levels": level_counts,
        }

        def write(folder: str) -> None:
            for name, forest in forests.items():
                forest.write(f"{folder}/{name}")
            files.write_text(
                spark, f"{folder}/manifest.json", json.dumps(metadata, indent=2)
            )

        publish(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        folder = current(spark, path)
        metadata = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
        forests = {
            name: MerkleForest.read(
                spark, f"{folder}/{name}", num_levels, metadata["fanout"]
            )
            for name, num_levels in metadata["levels"].items()
        }
        return cls(metadata["root"], **forests)
