"""Tests for the corpus pipeline and its stages."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from hazeline.llm import queries
from hazeline.llm.pii import find_spans
from tests.llm.support import documents, table_rows, with_conflicting_columns


def test_filters_injected_bad_records_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    source_table = pq.read_table(f"{data_dir}/documents.parquet")
    docs = {row["doc_id"]: row for row in source_table.to_pylist()}
    labels = table_rows(data_dir, "labels")
    items = [row["text"] for row in table_rows(data_dir, "benchmark")]
    clean_docs = [
        docs[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ]
    words = " ".join(
        row["text"]
        for row in clean_docs
        if row["lang"] == "en" and not find_spans(row["text"])
    ).split()
    duplicate_base, contaminated_base, pii_base = (
        " ".join(words[start::40][:300]) for start in range(3)
    )
    # Inject synthetic records: duplicates, a benchmark item, PII, and null or empty values.
    injected = [
        (5000, duplicate_base),
        (5000, duplicate_base),
        (5001, duplicate_base + " more"),
        (None, duplicate_base),
        (5002, f"{contaminated_base} {items[0]}"),
    ]
    injected += [(5003, f"{pii_base} ann@mail.example"), (5004, None), (5005, "")]
    rows = [{"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in injected]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(rows, source_table.schema)]
    )
    pq.write_table(
        table.append_column("kept", pa.nulls(len(table), pa.int32())),
        tmp_path / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)

    actual = corpus_pipeline.run(spark, str(tmp_path)).toArrow().to_pylist()
    processor = sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    texts = {
        row["doc_id"]: processor.decode(row["piece_ids"]) if row["piece_ids"] else ""
        for row in actual
    }
    assert len(set(texts.values())) == len(actual) and all(
        row["lossless"] for row in actual
    )
    assert (texts[5000], texts[5003]) == (
        duplicate_base,
        f"{pii_base} [EMAIL]",
    ) and not texts.keys() & {5001, None, 5002, 5005}
    assert not any(
        find_spans(text) or any(item in text for item in items)
        for text in texts.values()
    )
    bad_doc_retained = [
        row["doc_id"] in texts for row in labels if row["toxic"] or not row["quality"]
    ]
    assert sum(bad_doc_retained) <= 0.1 * len(bad_doc_retained) and sum(
        row["doc_id"] in texts for row in clean_docs
    ) >= 0.75 * len(clean_docs)


def test_redaction_leaves_rows_without_pii_unchanged(spark, data_dir):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "plain", "to a@b.example"]), "redacted_text"
    )
    redacted_df = corpus_pipeline.redact(spark, docs_df, data_dir)
    assert tuple(redacted_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    actual = [
        (row.text, row.n_chars) for row in redacted_df.orderBy("doc_id").collect()
    ]
    assert actual == [(None, None), ("plain", 5), ("to [EMAIL]", 10)]


def test_empty_tables_pass_through_every_stage(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).select("piece_ids").collect() == []
