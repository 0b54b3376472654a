"""Test forged manifests and proofs against a trusted root. All rows and forgeries are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shopspan.llm.manifest import Manifest
from shopspan.llm.manifest_audit import audit_manifest, verify_excerpt
from shopspan.llm.queries import excerpt_check, excerpt_proofs, manifest_check
from shopspan.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_manifest import leaf_hash, sha256
from tests.support import assert_same_rows

ROWS = [(n, "large", "en", n, f"Text {n}") for n in range(40)]
ROWS += [(None, None, None, None, text) for text in [*EDGE_CASE_TEXTS, None]] + [
    (7, "lone", "", 0, "")
]


def _make_docs_df(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema)).withColumn(
        "verified", F.lit(1)
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return Manifest.build(_make_docs_df(spark, ROWS))


def test_valid_manifests_pass_audit(spark, manifest):
    assert audit_manifest(manifest, manifest.root).collect() == []
    empty = Manifest.build(_make_docs_df(spark, []))
    assert audit_manifest(empty, None).collect() == []
    assert [row.fault for row in audit_manifest(empty, manifest.root).collect()] == [
        "missing"
    ]


def test_audit_locates_removed_leaves(manifest):
    leaves_df, *upper_levels = manifest.sources.levels
    remaining_df = leaves_df.filter(
        "doc_id IS NULL OR (doc_id != 20 AND source != 'lone')"
    )
    forged = replace(
        manifest,
        sources=replace(manifest.sources, levels=[remaining_df, *upper_levels]),
    )
    expected = [
        ("sources", 1, 1, 16, 32, "altered"),
        ("crown", 0, 0, 2, 3, "unfounded"),
    ]
    assert_same_rows(audit_manifest(forged, manifest.root), expected)


def test_rejects_rebuilt_manifest_with_mismatched_root(spark, manifest, tmp_path):
    Manifest.build(_make_docs_df(spark, ROWS[:1])).save(str(tmp_path))
    with pytest.raises(ValueError, match="altered"):
        manifest_check(spark, str(tmp_path), str(tmp_path), manifest.root)


def test_excerpt_is_verified_from_proofs_without_manifest(spark, manifest, tmp_path):
    valid_rows = [ROWS[3], *ROWS[40:]]
    edited = (*ROWS[4][:4], "Edited")
    manifest.save(f"{tmp_path}/manifest")
    _make_docs_df(spark, [*valid_rows, edited]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    proofs_df = excerpt_proofs(
        spark, str(tmp_path), f"{tmp_path}/manifest", str(tmp_path)
    )
    assert proofs_df.count() == len(valid_rows)
    verification_df = excerpt_check(
        spark, str(tmp_path), f"{tmp_path}/proofs", manifest.root
    )
    assert_same_rows(
        verification_df,
        [(*r[:2], leaf_hash(r), r != edited) for r in [*valid_rows, edited]],
    )


def test_rejects_proof_forged_from_leaf_hash_embedded_in_document(spark, no_broadcast):
    forged = (2, None, None, None, "Never released")
    doc_with_hash = (1, None, None, None, leaf_hash(forged))
    root, left = leaf_hash(doc_with_hash), "1:1---64:"
    assert sha256(left, leaf_hash(forged)) == root
    forged_proofs = [
        (leaf_hash(forged), [{"left": left, "right": ""}]),
        (leaf_hash(forged), None),
    ]
    schema = "leaf string, proof array<struct<left: string, right: string>>"
    proofs_df = create_small_df(
        spark, [*forged_proofs, (None, []), (root, []), (root, [])], schema
    )
    verification_df = verify_excerpt(
        _make_docs_df(spark, [doc_with_hash, forged]), proofs_df, root
    )
    assert_same_rows(
        verification_df.select("doc_id", "verified"), [(1, True), (2, False)]
    )
    assert verify_excerpt(_make_docs_df(spark, []), proofs_df.limit(0), root).isEmpty()
