"""Test the corpus pipeline on the sample documents and injected synthetic cases."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shopspan.sources.exports import read_parquet
from tests.llm.support import CONFLICTING_COLUMNS, read_sample_column
from tests.support import append_rows, link_tables, report

EMAIL_ADDRESS = "made.up@example.com"


def _read_stage_outputs(spark, source_dir, tmp_path, docs):
    link_tables(source_dir, tmp_path / "data", "benchmark")
    corpus_pipeline.run(
        spark, append_rows(tmp_path / "data", "documents", docs), str(tmp_path)
    )
    paths = (f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES)
    return [read_parquet(spark, path).toArrow() for path in paths]


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, tiny_dir, tmp_path
):
    sample = pq.read_table(f"{tiny_dir}/documents.parquet")
    vocabulary = " ".join(
        r["text"] for r in sample.to_pylist() if r["lang"] == "en"
    ).split()
    vocabulary = [word for word in vocabulary if word.isalpha()]
    clean_text, leak_prefix, pii_prefix, long_text = (
        " ".join(vocabulary[::step]) for step in (97, 89, 83, 2)
    )
    cases = {
        "clean": clean_text,
        "very long": long_text,
        "no text": None,
        "empty": "",
        "no letters": "12 34 !!",
        "another script": "Жили были щуки и ужи",
        "copy": clean_text,
        "near copy": f"{clean_text} and the",
        "leak": f"{leak_prefix} {read_sample_column(tiny_dir, 'benchmark', 'text')[0]}",
        "private": f"{pii_prefix} {EMAIL_ADDRESS}",
    }
    case_names = dict(enumerate(cases, 1_000))
    rows = [
        {"doc_id": doc_id, "text": cases[name]} for doc_id, name in case_names.items()
    ]
    rows += [rows[0], {"text": leak_prefix}]
    docs = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    for name in [*CONFLICTING_COLUMNS, "meta.url", "odd`name"]:
        docs = docs.append_column(name, pa.repeat("clash", len(docs)))

    *stage_outputs, packed = _read_stage_outputs(spark, tiny_dir, tmp_path, docs)
    assert all(table.schema.names == docs.schema.names for table in stage_outputs)
    ids = [set(table["doc_id"].to_pylist()) for table in (docs, *stage_outputs, packed)]
    dropped = [
        {case_names[i] for i in (old - new) & case_names.keys()}
        for old, new in zip(ids, ids[1:])
    ]
    assert dropped[0] == {"no text", "empty", "no letters", "another script"}
    assert dropped[1:] == [{"copy", "near copy"}, {"leak"}, set(), set()]
    assert (
        len(ids[-1]) > 0.8 * len(sample) and ids[-1] == ids[-2] and None not in ids[2]
    )
    assert len(stage_outputs[1]) == len(ids[2])
    reported_drops = [
        stage.get("dropped") for stage in report(tmp_path, "stages").values()
    ]
    assert reported_drops[:3] == [
        len(old) - len(new)
        for old, new in zip([docs, *stage_outputs], stage_outputs[:3])
    ]

    texts = {
        case_names.get(row["doc_id"]): row["text"]
        for row in stage_outputs[-1].to_pylist()
    }
    assert texts["clean"] == clean_text and texts["very long"] == long_text
    assert (
        texts["private"].startswith(pii_prefix)
        and EMAIL_ADDRESS not in texts["private"]
    )


def test_empty_input(spark, tiny_dir, tmp_path):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet")[:0]
    assert [
        len(table) for table in _read_stage_outputs(spark, tiny_dir, tmp_path, docs)
    ] == [0] * 5
