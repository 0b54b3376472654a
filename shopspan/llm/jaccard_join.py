"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets. Only the smallest id in each group is searched.
2. Count shingles across all groups. Shingles that occur once cannot contribute to an overlap, and
   most documents have too few remaining shingles to be candidates (``shingle_counts``).
3. Partition the candidates into blocks of bounded size, and run each candidate as a T-occurrence
   query against the inverted lists of the others (``jaccard_blocks``, ``divide_skip``).
4. Merge the per-block spanning forests into connected components (``components``).

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics
from shopspan.llm.components import connected_components
from shopspan.llm.jaccard_blocks import counted_forests, spanning_forests
from shopspan.llm.shingle_counts import (
    find_common_shingles,
    fingerprint_chunks,
    build_candidate_sets,
)
from shopspan.llm.tables import (
    select_id_and_text,
    limit_arrow_batch_size,
    deduplicate_by_doc_id,
    build_lookup,
    exclude_documents,
)
from shopspan.operators.lookup import join_lookup

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)
BLOCK_POSTINGS = 50_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float | Fraction = THRESHOLD,
    count_links: bool = True,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and, optionally, n_links for each document.

    Two documents are linked if the Jaccard similarity of their word shingle sets is greater than or
    equal to ``threshold``. n_links is the number of directly linked documents, and component_id is
    the smallest id in the connected component. ``block_postings`` is the approximate maximum number
    of shingles on either side of a block search; it does not affect the result.

    Links among exact duplicates, and among the closest near-duplicates in a large group, are
    counted without being enumerated; links of less similar members are enumerated individually.
    Disabling ``count_links`` yields the same components, and all duplicates linked to one of a few
    hubs are processed in linear time.

    Texts are never truncated. Null or empty texts have no shingles and no links. Rows with a null
    doc_id are dropped. Rows sharing a doc_id are treated as one document; if their texts differ,
    the one with the smallest hash is used. Empty input returns no rows. Other columns are ignored.
    """
    threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    fingerprints = materialize(
        fingerprint_chunks(limit_arrow_batch_size(docs), shingle_words)
    )
    doc_fingerprints = fingerprints.select(F.inline("documents"))
    unique_docs = (
        doc_fingerprints.groupBy("doc_id")
        .agg(F.min(F.struct("version", "size", "digest")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    groups, metrics = materialize_with_metrics(
        unique_docs.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("version", "doc_id").alias("version"),
            F.count("*").alias("copies"),
        ),
        postings=F.sum("size"),
    )

    join_keys = ["doc_id", "version"]
    redundant_keys = (
        doc_fingerprints.select(join_keys).distinct().join(groups, join_keys, "anti")
    )
    representatives = join_lookup(docs, redundant_keys, join_keys, "anti")
    common_shingles = find_common_shingles(fingerprints)
    num_postings = metrics["postings"] or 0
    candidates = materialize(
        build_candidate_sets(
            representatives,
            groups,
            shingle_words,
            threshold,
            num_postings,
            common_shingles,
        )
    )
    build_forests = counted_forests if count_links else spanning_forests
    forests = build_forests(candidates, threshold, block_postings)

    roots = connected_components(forests.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    group_links = (
        groups.join(
            forests.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .join(roots, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    doc_components = build_lookup(group_links.filter("links > 0")).join(
        unique_docs, ["digest"]
    )
    link_count_exprs = ["coalesce(links, 0) AS n_links"] if count_links else []
    return doc_components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        *link_count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float | Fraction = THRESHOLD,
) -> DataFrame:
    """Keep one row per component, the one with the smallest doc_id, preserving all columns."""
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    return exclude_documents(
        deduplicate_by_doc_id(docs), components.filter("doc_id <> component_id")
    )
