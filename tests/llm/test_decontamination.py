"""Test benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from shopspan.llm.decontamination import drop_contaminated, find_contamination
from shopspan.llm.queries import benchmark_contamination
from shopspan.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, physical_plan


def _tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def _brute_force(texts, items, size=10):
    shingle_index = {}
    for item_id, text in items:
        item_tokens = _tokenize(text)
        for start in range(max(len(item_tokens) - size + 1, 1) if item_tokens else 0):
            shingle_index.setdefault(item_tokens[start : start + size], set()).add(
                item_id
            )
    for doc_tokens in map(_tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, shingle_index)):
            for start in range(len(doc_tokens) - length + 1):
                if doc_tokens[start : start + length] in shingle_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= shingle_index[doc_tokens[start : start + length]]
        yield len(doc_tokens), len(matched_positions), sorted(matched_ids - {None})


def _make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "id long, text string")
    ).selectExpr("* EXCEPT (id, item_id)", "id AS item_id")


def _assert_matches_brute_force(spark, texts, items, size=10):
    actual = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), _make_benchmark_df(spark, items), size
        )
    )
    assert [row[1:4] for row in actual] == list(_brute_force(texts, items, size))
    return actual


def test_detects_injected_passages_and_handles_edge_cases(spark):
    passage = words("item", 25)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:17])),
        (9, "Éa b"),
        (3, "lonely"),
        (None, "no id at all"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        "-".join(passage[:10]).upper(),
        " ".join(passage[:9]),
        f"{prose(1, 30)} {' '.join(passage)} {prose(2, 30)} {' '.join(passage[3:14])}",
        " ".join(reversed(passage)),
        "éa b, ÉA B. Lonely",
        "no id at all",
        " ".join(passage * 2_000),
        *EDGE_CASE_TEXTS,
    ]
    actual = _assert_matches_brute_force(spark, texts, items + items)
    assert [row.n_hit for row in actual[:6]] == [10, 0, 36, 0, 3, 4]
    assert actual[4].spans == [(2, 4), (4, 5)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_matches_brute_force_with_high_frequency_shingles(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(120)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=2 + item_id))) for item_id in range(12)
    ]
    _assert_matches_brute_force(spark, texts, items, size=6)


def test_merges_rows_with_duplicate_doc_ids(spark):
    docs = documents(spark, ["a b", "a b", "x y z", "a b"], [1, 1, 1, None])
    assert find_contamination(
        docs, _make_benchmark_df(spark, [(1, "a b")])
    ).collect() == [(1, 3, 2, [1], [(0, 2)])]


def test_handles_empty_inputs(spark):
    _assert_matches_brute_force(spark, ["some words", None], [])
    _assert_matches_brute_force(spark, [], [(1, "some words")])


def test_drop_contaminated_preserves_all_columns(spark):
    docs = documents(spark, ["clean", "a leak", None])
    assert (
        collect_sorted_by_id(
            drop_contaminated(docs, _make_benchmark_df(spark, [(1, "leak")]))
        )
        == collect_sorted_by_id(docs)[::2]
    )


def test_query_hashes_item_ids_without_python_udfs(spark, data_dir):
    result = benchmark_contamination(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    items = zip(
        *(
            read_sample_column(data_dir, "benchmark", name)
            for name in ("item_id", "text")
        )
    )
    expected = _brute_force(read_sample_column(data_dir, "documents", "text"), items)
    for row, (n_words, n_hit, ids) in zip(
        collect_sorted_by_id(result), expected, strict=True
    ):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert row[1:] == (n_words, n_hit, len(ids), digest, n_hit > 0)
    assert_matches_sql(result, data_dir, "benchmark_contamination")
