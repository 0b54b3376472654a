"""Test secret scanning against Python's ``re`` module. All credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopspan.llm.queries import secret_scan
from shopspan.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_candidate_blocks,
    find_secrets,
    trigram_postings,
)
from shopspan.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_column,
)
from tests.support import physical_plan

ACCESS_KEY = "AKIA" + "X7" * 8
HEX = "0123456789abcdef01234567"

# Reference versions of the base rules: match greedily, then filter on a group's length.
PLAIN_RULES = (
    BASE_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24),
)


def _brute_force_scan(text, rules=PLAIN_RULES + RULES[3:]):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def _matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        _matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]{16,}", AllOf(("aki", "kia"))),
        ("ab_?c", AnyOf((AllOf(("ab_", "b_c")), "abc"))),
        ("(abc)+.*(?:xyz|uvw)", AllOf(("abc", AnyOf(("uvw", "xyz"))))),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|de", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        ("a[^b]c", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, query):
    assert build_trigram_query(pattern) == query


@pytest.mark.parametrize(
    "pattern", [*(rule.pattern for rule in RULES), "a(bc|d?e){1,2}f[gh]i?jk"]
)
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert _matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
    )


def test_spans_match_brute_force_scan(spark):
    texts = [
        f'🍜é token = "{HEX}" and {ACCESS_KEY}, not {ACCESS_KEY[:-1]} or {HEX[:-1]}',
        "PassWord':  'abc/+=.' APIKEY=12345 api_key=123456",
        "token: token:abcdefg",
        "toKen=abcdefg İİİ secret=abcdefg",
        f"ghp_{'a1' * 18} xoxb-{'1' * 12} sk_live_{'Z' * 16} https://ann:made-up@example.com",
        f"-----BEGIN RSA PRIVATE KEY----- eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9}",
        f"{HEX} é " * 3_000,
        "a" * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    ids = [(i - 3) * 2**40 + i for i in range(len(texts))]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts, ids)))
    assert [row.secrets for row in rows] == [_brute_force_scan(text) for text in texts]
    assert rows[0].secrets == [("assign", 3, 36), ("hex", 12, 36), ("access", 42, 62)]
    assert rows[2].secrets == []


def test_index_selects_only_documents_with_all_trigrams(spark):
    postings = trigram_postings(documents(spark, ["AKIA", "aki", "kia, aki", None]))
    assert find_candidate_blocks(postings, [build_trigram_query("AKIA")]).collect() == [
        (0, [0b101])
    ]


def test_saved_index_supports_new_rules(spark, tmp_path):
    docs = documents(spark, ["é pin: 1234", "nothing"])
    trigram_postings(docs).write.parquet(str(tmp_path / "index"))
    actual = find_secrets(
        docs, [Rule("pin", r"pin: \d+")], spark.read.parquet(f"{tmp_path}/index")
    )
    assert [row.secrets for row in collect_sorted_by_id(actual)] == [
        [("pin", 2, 11)],
        [],
    ]


def test_duplicate_and_null_ids_without_broadcast(spark, no_broadcast):
    docs = documents(
        spark, [ACCESS_KEY] * 50 + ["clean", ACCESS_KEY], [7] * 51 + [None]
    )
    secret_counts = [
        (row.doc_id, len(row.secrets)) for row in find_secrets(docs).collect()
    ]
    assert sorted(secret_counts, key=str) == [(7, 0), *[(7, 1)] * 50, (None, 1)]


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_hashes_base_rule_spans_without_python_udfs(spark, data_dir):
    result = secret_scan(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    for row, text in zip(
        collect_sorted_by_id(result),
        read_sample_column(data_dir, "documents", "text"),
        strict=True,
    ):
        spans = _brute_force_scan(text, PLAIN_RULES)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in PLAIN_RULES]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
