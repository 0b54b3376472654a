"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the input table directory.
All stages except the last preserve the columns of ``docs``, regardless of their names. Texts are
never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.cli import main
from shopspan.jobs import Output
from shopspan.llm.decontamination import drop_contaminated
from shopspan.llm.jaccard_join import drop_near_duplicates
from shopspan.llm.language_id import fit_language_classifier, filter_identified
from shopspan.llm.packing import pack_documents
from shopspan.llm.pseudonyms import require_secret, get_session_secret, with_pseudonyms
from shopspan.llm.tables import read_corpus_table, read_documents
from shopspan.sources.exports import export_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on rows with a ``lang`` label and drop texts in unknown languages.

    Null and empty texts are dropped; texts that are ambiguous between known languages are kept.
    Duplicate and unlabeled rows are classified by their text like any other row.
    """
    return filter_identified(docs, fit_language_classifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest doc_id in each group.

    Identical rows and rows that share an id are reduced to one. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table, and rows with a null id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows and text lengths, so ``n_chars`` stays valid."""
    return with_pseudonyms(docs, get_session_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with token ids and a checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]
_DROP_REASONS = {
    "language_id": "in no learned language",
    "near_duplicates": "a copy of a kept document, or without an id",
    "decontamination": "quotes the benchmark",
}


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet output that the next one reads.

    The ``stages`` report records each stage's input and output row counts and its drop reason.
    """
    output = Output(spark, "corpus_pipeline", out_dir)
    docs = read_documents(spark, sf_dir)
    row_count, metrics = docs.count(), {}
    for name, stage in STAGES:
        docs = export_parquet(stage(spark, docs, sf_dir), output.path(name))
        input_count, row_count = row_count, docs.count()
        metrics[name] = {"rows_in": input_count, "rows_out": row_count}
        if name in _DROP_REASONS:
            metrics[name] |= {
                "dropped": input_count - row_count,
                "reason": _DROP_REASONS[name],
            }
    output.report("stages", metrics)
    return docs


if __name__ == "__main__":
    main(jobs={"run": require_secret(run)})
