"""Test the Merkle manifest against a node-by-node reference implementation on synthetic rows."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shopspan.llm.manifest import Manifest
from shopspan.llm.queries import corpus_manifest, manifest_check, manifest_update
from shopspan.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _build_merkle_tree(digests, fanout):
    """Return the root hash and each digest's proof (its left and right siblings at every level)."""
    positions = list(range(len(digests)))
    proofs = [[] for _ in digests]
    while len(digests) > 1:
        sibling_groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for i, proof in enumerate(proofs):
            positions[i], offset = divmod(positions[i], fanout)
            siblings = sibling_groups[positions[i]]
            proof.append(
                {
                    "left": "".join(siblings[:offset]),
                    "right": "".join(siblings[offset + 1 :]),
                }
            )
        digests = [sha256(*siblings) for siblings in sibling_groups]
    return digests[0], proofs


def reference_manifest(rows, fanout=16):
    """Map (doc_id, source, lang, n_chars, text) rows to (doc_id, source, leaf, subroot, root, proof)."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        _build_merkle_tree([leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (*row[:2], leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def _make_docs_df(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    conflicting_columns = dict.fromkeys(
        ("tree", "low", "proof", "copy", "leaf", "root"), F.lit(7)
    )
    return with_conflicting_columns(create_small_df(spark, rows, schema)).withColumns(
        conflicting_columns
    )


def _make_corpus_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (7 * n % 1_009 - 99, source, "en", n, f"Text {n}")
        for n, source in enumerate(sources)
    ]


def test_proofs_match_reference_for_varying_tree_heights(spark):
    sizes = {None: 17, "": 1, "Z": 16, "a": 256, "é": 257, "￿": 2, "🍜": 33}
    rows = _make_corpus_rows(sizes | {f"lone{n}": 1 for n in range(10)})
    proofs_df = Manifest.build(_make_docs_df(spark, rows).repartition(5)).proofs()
    assert_same_rows(proofs_df, reference_manifest(rows))
    assert not any(
        name in physical_plan(proofs_df)
        for name in ("Window", "NestedLoop", "Cartesian")
    )


def test_verifies_edge_case_and_duplicate_rows_with_skewed_source(spark, no_broadcast):
    rows = [
        (n % 3, "odd", None, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "-"])
    ]
    rows += [
        (None,) * 5,
        (None, "odd", "", 0, "no id"),
        *[(5, "hot", "en", 4, "copy")] * 70,
    ]
    docs = _make_docs_df(spark, rows)
    verification_df = Manifest.build(docs, fanout=5).verify(docs)
    assert_same_rows(
        verification_df,
        [(*row, row[4], True) for row in reference_manifest(rows, fanout=5)],
    )


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark):
    row = (1, "only", "en", 2, "Hi")
    leaf = sha256("1:1", "4:only", "2:en", "1:2", "2:Hi")
    assert_same_rows(
        Manifest.build(_make_docs_df(spark, [row])).proofs(),
        [(1, "only", *[leaf] * 3, [])],
    )
    empty = Manifest.build(_make_docs_df(spark, []))
    assert empty.root is None and empty.verify(_make_docs_df(spark, [row])).isEmpty()


def test_saved_manifest_detects_changed_missing_and_new_documents(spark, tmp_path):
    rows = _make_corpus_rows({"a": 20, "b": 3})
    Manifest.build(_make_docs_df(spark, rows)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    edited = (*rows[0][:4], "text 0")
    moved = (rows[1][0], "b", *rows[1][2:])
    added = (-1, *rows[3][1:])
    updated_df = _make_docs_df(spark, [edited, moved, added, *rows[3:]])

    results_by_id = {row.doc_id: row for row in manifest.verify(updated_df).collect()}
    assert {i for i, row in results_by_id.items() if not row.verified} == {
        row[0] for row in rows[:3]
    }
    node = leaf_hash(edited)
    for step in results_by_id[edited[0]].proof:
        node = sha256(step.left, node, step.right)
    assert (
        results_by_id[edited[0]].folded_root == node
        and results_by_id[rows[2][0]].folded_root is None
    )
    assert_same_rows(
        manifest.unlisted(updated_df),
        [(*r[:2], leaf_hash(r)) for r in (edited, moved, added)],
    )


def test_rejects_fanout_of_one(spark):
    with pytest.raises(ValueError):
        Manifest.build(_make_docs_df(spark, []), fanout=1)


def test_commands_save_and_verify_manifest_of_sample_documents(
    spark, tiny_dir, tmp_path
):
    sources_df = corpus_manifest(spark, tiny_dir, str(tmp_path))
    verified_df = manifest_check(spark, tiny_dir, f"{tmp_path}/manifest").filter(
        "verified"
    )
    source_counts_df = verified_df.groupBy("source", "subroot", "root").count()
    assert_same_rows(
        source_counts_df.select("source", "count", "subroot", "root"), sources_df
    )


def test_incremental_update_matches_full_rebuild_root_and_reports_changes(
    spark, no_broadcast
):
    rows = [
        *_make_corpus_rows({"grows": 16, None: 20, "ends": 1}),
        *[(None, "twins", "en", 1, "x")] * 2,
    ]
    edited = (*rows[16][:4], None)
    moved = (rows[17][0], "new", *rows[17][2:])
    upserts = [edited, moved, (5_000, "grows", "en", 1, "y"), rows[0], rows[-1]]
    old_manifest = Manifest.build(_make_docs_df(spark, rows))
    new_manifest = old_manifest.updated(
        _make_docs_df(spark, upserts), removed=_make_docs_df(spark, [rows[36]])
    )
    assert (
        new_manifest.root
        == reference_manifest([*upserts, *rows[1:16], *rows[18:36]])[0][4]
    )
    expected = [
        (edited[0], None, "changed"),
        (moved[0], "new", "added"),
        (5_000, "grows", "added"),
    ]
    expected += [(*row[:2], "removed") for row in (rows[17], rows[36], rows[-1])]
    assert_same_rows(new_manifest.changes_since(old_manifest), expected)


def test_diff_of_single_edit_compares_one_group_of_sibling_leaves(spark, tmp_path):
    rows = _make_corpus_rows({"large": 768, "small": 3})
    old_manifest = Manifest.build(_make_docs_df(spark, rows))
    old_manifest.save(f"{tmp_path}/first")
    _make_docs_df(spark, [(*rows[5][:4], "Edited")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    changes_df = manifest_update(
        spark, str(tmp_path), f"{tmp_path}/first", str(tmp_path)
    )
    assert changes_df.collect() == [(rows[5][0], "large", "changed")]
    new_manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    assert new_manifest.sources.leaves_apart(old_manifest.sources).count() == 2 * 16

    empty = Manifest.build(_make_docs_df(spark, []))
    assert_same_rows(
        old_manifest.changes_since(empty), [(*row[:2], "added") for row in rows]
    )
    assert empty.changes_since(empty).isEmpty()
