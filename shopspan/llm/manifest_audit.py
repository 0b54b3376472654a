"""Integrity checks that trust only a published root digest.

``Manifest.verify`` trusts the manifest's leaves, so it cannot detect a document that was removed
along with its leaf. ``audit_manifest`` validates the manifest itself against the root.
``verify_excerpt`` needs no manifest, only the documents to check and their proofs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.llm.manifest import Manifest, build_leaves
from shopspan.llm.merkle_forest import root_from_proof, find_mismatches
from shopspan.llm.tables import build_lookup
from shopspan.sources.tables import create_small_df

_DIGEST_CHARS = 64
_ROOT_SCHEMA = "tree long, low long, high long, digest string"


def audit_manifest(manifest: Manifest, root: str | None) -> DataFrame:
    """Return the nodes inconsistent with ``root``; empty if the manifest is complete and valid.

    Each row has ``forest`` ('sources' or 'crown'), ``level`` and the other ``find_mismatches``
    columns. A missing, added or modified leaf is reported at its parent, whose interval locates it.
    A root of None means an empty corpus. No text is read, so the doc_id and source stored with each
    leaf are not validated.
    """
    top_levels = manifest.crown.levels
    subroots = manifest.sources.roots().selectExpr(
        "tree AS low", "tree + 1 AS high", "digest"
    )
    subroots = subroots.withColumn("tree", F.lit(0).cast("long"))
    trusted_root = [(0, 0, top_levels[0].count(), root)] if root else []
    trusted_root = create_small_df(
        top_levels[0].sparkSession, trusted_root, _ROOT_SCHEMA
    )
    top_mismatches = (
        manifest.crown.faults()
        .union(find_mismatches(top_levels[0], subroots, 0))
        .union(find_mismatches(top_levels[-1], trusted_root, len(top_levels) - 1))
    )
    source_mismatches = manifest.sources.faults().selectExpr("'sources' AS forest", "*")
    return source_mismatches.union(top_mismatches.selectExpr("'crown'", "*"))


def _has_only_digests(step: Column) -> Column:
    """Check that both sides of a proof step contain only complete hex digests.

    Otherwise a step could reconstruct a real document whose text embeds a forged document's leaf.
    """
    left_valid, right_valid = (
        (F.length(side) % _DIGEST_CHARS == 0) & ~side.rlike("[^0-9a-f]")
        for side in (step["left"], step["right"])
    )
    return left_valid & right_valid


def verify_excerpt(docs: DataFrame, proofs: DataFrame, root: str) -> DataFrame:
    """Check each row of ``docs`` against ``root``, returning doc_id, source, leaf and ``verified``.

    ``proofs`` has ``leaf`` and ``proof`` columns, as returned by ``Manifest.proofs``, and may be
    untrusted: missing, duplicate, null or forged proofs cannot verify additional rows. Nulls are
    treated as regular values, text is never truncated, and duplicate rows are preserved. Empty
    input returns no rows. Other columns are ignored.
    """
    is_valid = F.forall("proof", _has_only_digests) & (
        root_from_proof("leaf", "proof") == root
    )
    verified = build_lookup(
        proofs.filter(is_valid).selectExpr("leaf", "true AS verified").distinct()
    )
    leaves = build_leaves(docs).withColumnRenamed("digest", "leaf")
    return verified.join(leaves, ["leaf"]).fillna({"verified": False})
