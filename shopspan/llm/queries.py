"""Queries that run each corpus operator on a directory's full tables and return flat results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.jobs import Output
from shopspan.llm.columns import in_fold
from shopspan.llm.decontamination import find_contamination
from shopspan.llm.hard_negatives import mine_hard_negatives
from shopspan.llm.jaccard_join import jaccard_components
from shopspan.llm.language_id import fit_language_classifier, identify_languages
from shopspan.llm.language_model import score_documents
from shopspan.llm.license_scan import find_licenses
from shopspan.llm.manifest import Manifest
from shopspan.llm.manifest_audit import audit_manifest, verify_excerpt
from shopspan.llm.neighbours import search_all_dimensions
from shopspan.llm.packing import SEQUENCE_TOKENS, pack_documents
from shopspan.llm.pseudonyms import pseudonymize, get_session_secret
from shopspan.llm.quality import fit_quality_model, score_quality
from shopspan.llm.secret_scan import BASE_RULES, find_secrets
from shopspan.llm.tables import read_corpus_table, read_documents
from shopspan.llm.token_counts import count_tokens
from shopspan.sources.exports import export_parquet
from shopspan.sources.publishing import current


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of 'kind:start:end' entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _filter_spans_by_kind(spans_col: str, *kinds: str) -> Column:
    return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind("secrets", kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind("secrets", *kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities with a recurrent model trained on six of seven folds."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(7, 2))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and license notices, including wording differences."""
    licenses = F.sort_array(F.array_distinct("notices.license"))
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(licenses, ",").alias("licenses"),
        F.to_json("notices").alias("notices"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Cluster exact and near-duplicate documents, optionally counting each document's links."""
    return jaccard_components(read_documents(spark, data_dir), count_links=count_links)


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    return pseudonymize(
        read_documents(spark, data_dir), get_session_secret(spark)
    ).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_spans"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two of three folds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    ).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family", "coverage"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_all_dimensions(embeddings, embeddings.filter("vec_id % 100 = 0"))


def corpus_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the Merkle ``manifest`` of the documents, and list each source's subroot."""
    manifest = Manifest.build(read_documents(spark, data_dir))
    manifest.save(Output(spark, "corpus_manifest", out_dir).path("manifest"))
    return manifest.subroots().withColumn("root", F.lit(manifest.root).cast("string"))


def manifest_check(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str | None = None
) -> DataFrame:
    """Verify each document listed in a saved manifest against the manifest's Merkle root.

    If a trusted ``root`` is given, first reject a manifest that is incomplete or does not match it.
    """
    manifest = Manifest.load(spark, manifest_dir)
    if root is not None and (violation := audit_manifest(manifest, root).first()):
        raise ValueError(
            f"the manifest does not lead to the trusted root: {violation.asDict()}"
        )
    return manifest.verify(read_documents(spark, data_dir)).drop("proof")


def excerpt_proofs(
    spark: SparkSession, data_dir: str, manifest_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export inclusion ``proofs`` from a saved manifest, to distribute with a corpus excerpt."""
    proofs = Manifest.load(spark, manifest_dir).proofs(read_documents(spark, data_dir))
    return export_parquet(
        proofs, Output(spark, "excerpt_proofs", out_dir).path("proofs")
    )


def excerpt_check(
    spark: SparkSession, data_dir: str, proofs_dir: str, root: str
) -> DataFrame:
    """Verify each document against a trusted corpus root using the ``excerpt_proofs`` output."""
    proofs = spark.read.parquet(current(spark, proofs_dir))
    return verify_excerpt(read_documents(spark, data_dir), proofs, root)


def manifest_update(
    spark: SparkSession, data_dir: str, manifest_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised documents into a ``manifest``, save it, and return the changes."""
    previous_manifest = Manifest.load(spark, manifest_dir)
    manifest = previous_manifest.updated(read_documents(spark, data_dir))
    manifest.save(Output(spark, "manifest_update", out_dir).path("manifest"))
    return manifest.changes_since(previous_manifest)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the token limit."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = 50
) -> DataFrame:
    """Mine training triplets for the embeddings whose id is divisible by ``anchor_step``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % anchor_step == 0)
