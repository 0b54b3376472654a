"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopspan.llm import jaccard_blocks
from shopspan.llm.components import connected_components
from shopspan.llm.divide_skip import InvertedIndex, merge_skip
from shopspan.llm.jaccard_blocks import link_forests
from shopspan.llm.jaccard_join import drop_near_duplicates, jaccard_components
from shopspan.llm.queries import jaccard_join
from shopspan.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_column,
    words,
)
from tests.support import assert_matches_sql


def _brute_force(texts, width=5, threshold=Fraction(3, 4)):
    """Return each text's index, distinct shingle count, component ID and link count."""
    sequences = [tuple((text or "").encode().lower().split()) for text in texts]
    shingles = [
        {w[i : i + width] for i in range(max(len(w) - width + 1, bool(w)))}
        for w in sequences
    ]
    roots = np.arange(len(texts))
    link_counts = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingles), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts.update((a, b))
            roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [(i, len(shingles[i]), roots[i], link_counts[i]) for i in range(len(texts))]


def _apply_random_edits(base, seed, num_edits):
    rng, edited = random.Random(seed), list(base)
    for i in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}-{i}"
    return " ".join(edited)


def test_merge_skip_matches_brute_force_counts():
    rng = random.Random(0)
    for _ in range(300):
        posting_lists = [
            sorted(rng.sample(range(30), rng.randint(1, 20))) for _ in range(8)
        ]
        min_overlap, records = rng.randint(1, 8), range(
            rng.randrange(10), rng.randrange(10, 31)
        )
        counts = Counter(record for postings in posting_lists for record in postings)
        expected = [
            (record, counts[record])
            for record in records
            if counts[record] >= min_overlap
        ]
        assert list(merge_skip(posting_lists, min_overlap, records)) == expected


def test_index_search_returns_exact_overlaps():
    rng = np.random.default_rng(0)
    sets = [rng.choice(60, rng.integers(1, 50), replace=False) for _ in range(80)]
    index = InvertedIndex(sets)
    for min_overlap in range(1, 45):
        query = rng.choice(70, 45, replace=False)
        overlaps = {i: len(np.intersect1d(query, sets[i])) for i in range(5, 70)}
        actual = dict(zip(*index.search(query, min_overlap, range(5, 70))))
        assert actual == {
            i: overlap for i, overlap in overlaps.items() if overlap >= min_overlap
        }


def test_threshold_boundaries_transitive_links_and_edge_cases(spark):
    tokens = [f"w{i}" for i in range(200)]
    long_tokens = words("long", 60_000)
    texts = [
        *(" ".join(tokens[:count]) for count in (7, 8)),
        *(" ".join(tokens[10:count]) for count in (88, 114)),
        *(" ".join(tokens[start : start + 40]) for start in range(150, 120, -3)),
        *("One two", "one\t TWO\n", "two one", "É two", "é two"),
        *(
            " ".join(long_tokens),
            _apply_random_edits(long_tokens, 1, 1_000),
            _apply_random_edits(long_tokens, 2, 3_000),
        ),
        *("la " * 5, "la " * 500),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = collect_sorted_by_id(jaccard_components(documents(spark, texts)))
    assert actual == _brute_force(texts)
    assert [row.component_id for row in actual[:14]] == [0, 0, 2, 3, *[4] * 10]


def test_skewed_groups_are_split_without_losing_links(spark, no_broadcast):
    base = words("base", 80)
    footer = " ".join(words("footer", 12))
    texts = [
        *(_apply_random_edits(base, seed, seed % 4) for seed in range(200)),
        *(
            f"{' '.join(words(seed % 1_090, seed % 7))} {footer}"
            for seed in range(1_500)
        ),
    ]
    docs = documents(spark, texts).coalesce(2)
    assert collect_sorted_by_id(
        jaccard_components(docs, block_postings=2_000)
    ) == _brute_force(texts)


@pytest.fixture
def searched_links(monkeypatch):
    """Return a function that counts the link endpoints found by the latest block search."""
    results = []

    def link_forests_spy(*args):
        results.append(link_forests(*args))
        return results[-1]

    monkeypatch.setattr(jaccard_blocks, "link_forests", link_forests_spy)
    return lambda: results[-1].selectExpr("coalesce(sum(links), 0)").first()[0]


def test_dense_cluster_connects_through_hubs_without_losing_outliers(
    spark, searched_links
):
    base = words("base", 80)
    texts = [
        _apply_random_edits(base, seed, 1 if seed % 10 else seed // 10 % 5)
        for seed in range(600)
    ]
    texts += [
        " ".join([*base[shift:], *words("tail", shift)]) for shift in range(5, 80, 5)
    ]
    components_df = jaccard_components(
        documents(spark, texts), count_links=False, block_postings=4_000
    )
    expected = _brute_force(texts)
    assert collect_sorted_by_id(components_df) == [row[:3] for row in expected]
    assert searched_links() < sum(row[3] for row in expected) / 4


def test_large_cluster_of_moderately_similar_documents_searches_few_links(
    spark, searched_links
):
    texts = [_apply_random_edits(words("base", 100), seed, 2) for seed in range(1_500)]
    components_df = jaccard_components(
        documents(spark, texts), count_links=False, block_postings=2_500
    )
    expected = _brute_force(texts)
    assert collect_sorted_by_id(components_df) == [row[:3] for row in expected]
    assert searched_links() < len(texts) < sum(row[3] for row in expected) / 50


def test_cliques_and_their_neighbors_have_exact_link_counts(spark, searched_links):
    base = words("base", 150)
    variant = [*base[:138], *words("ending", 12)]
    texts = [
        _apply_random_edits(base, seed, 1 + seed % 2 if seed % 5 else seed % 7)
        for seed in range(500)
    ]
    texts += [
        _apply_random_edits(variant, seed, 1 + seed % 3) for seed in range(500, 650)
    ]
    texts += [*texts[:40], *(" ".join(base[:count]) for count in range(105, 150, 3))]
    expected = _brute_force(texts)
    assert (
        collect_sorted_by_id(
            jaccard_components(documents(spark, texts), block_postings=4_000)
        )
        == expected
    )
    assert searched_links() < sum(row[3] for row in expected) * 0.75


def test_large_near_duplicate_clique_is_counted_without_search(spark, searched_links):
    template = " ".join(words("form", 60))
    count = 20_000
    docs = documents(spark, [f"{template} number{number}" for number in range(count)])
    assert collect_sorted_by_id(jaccard_components(docs)) == [
        (i, 57, 0, count - 1) for i in range(count)
    ]
    assert searched_links() == 0


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.5), (2, 0.3)])
def test_custom_shingle_widths_and_thresholds(spark, width, threshold):
    rng = random.Random(width)
    letters = "abcdefghijkl"[::width]
    texts = [" ".join(rng.choices(letters, k=rng.randrange(9))) for _ in range(150)]
    components_df = jaccard_components(documents(spark, texts), width, threshold)
    assert collect_sorted_by_id(components_df) == _brute_force(
        texts, width, Fraction(str(threshold))
    )


def test_duplicate_and_null_ids(spark):
    base = words("base", 60)
    texts = [" ".join(base)] * 3 + [
        _apply_random_edits(base, 1, 1),
        "one text",
        "another text",
    ]
    components_df = jaccard_components(
        documents(spark, texts, [5, 5, None, -(2**62), 9, 9])
    )
    assert collect_sorted_by_id(components_df) == [
        (-(2**62), 56, -(2**62), 1),
        (5, 56, -(2**62), 1),
        (9, 1, 9, 0),
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["nothing in common", "with this one"]]
)
def test_tables_without_links(spark, texts):
    assert collect_sorted_by_id(
        jaccard_components(documents(spark, texts))
    ) == _brute_force(texts)


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    docs = documents(spark, ["a copy", "A  copy", None])
    assert (
        collect_sorted_by_id(drop_near_duplicates(docs))
        == collect_sorted_by_id(docs)[::2]
    )


def test_deduplication_removes_duplicate_rows_and_ids(spark):
    docs = documents(
        spark, ["a copy", "A  copy", None, "one", "other"], [0, 1, 2, 3, 3]
    )
    deduplicated = collect_sorted_by_id(drop_near_duplicates(docs.union(docs)))
    assert [row.doc_id for row in deduplicated] == [0, 2, 3] and set(
        deduplicated
    ) < set(collect_sorted_by_id(docs))


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    links = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    roots = dict(
        connected_components(create_small_df(spark, links, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


def test_query_matches_brute_force_and_sql_on_sample_documents(spark, data_dir):
    components_df = jaccard_join(spark, data_dir, count_links=True)
    assert collect_sorted_by_id(components_df) == _brute_force(
        read_sample_column(data_dir, "documents", "text")
    )
    assert_matches_sql(jaccard_join(spark, data_dir), data_dir, "jaccard_join")
