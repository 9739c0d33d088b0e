"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hazeline.llm import chat, pii, rules, warc
from hazeline.llm.cotraining import classify_quality
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.frames import as_utf8_bytes, checkpoint_and_clean_shuffle
from hazeline.llm.near_duplicates import find_near_duplicates
from hazeline.llm.pieces import encode_pieces
from hazeline.llm.repeats import remove_duplicate_substrings
from hazeline.llm.token_files import read_token_files, write_token_files
from hazeline.sources.folders import ScratchSpace, new_temp_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PASSAGE_WORDS = 51


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory}/{filename}"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the rest.

    The last two columns count repeated passages of over 50 words, including those too short to be removed.
    """
    num_bytes = length(as_utf8_bytes()).cast("long")
    num_repeated_words = aggregate(
        "repeated_passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        num_repeated_words.alias("n_repeated_words"),
        size("repeated_passages").cast("long").alias("n_repeated_passages"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its coverage."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and report whether it decodes losslessly."""
    encoded_df = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "lossless",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's low-quality and toxicity probabilities with a co-trained classifier."""
    scored_df = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    return scored_df.select("doc_id", "kept", "p_low_quality", "p_toxic")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a hash of those spans, and a list of all spans."""
    base_kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    clustered_df = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "class_size", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as WARC files in the shared directory, read them back and summarize each assembled capture."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = checkpoint_and_clean_shuffle(
        ScratchSpace(spark), warc.read_archives(spark, archive_dir, payloads=False)
    )
    return warc.assemble_captures(records).selectExpr(
        "response.page_id",
        "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
        "bigint(size(requests)) AS n_requests",
        "bigint(size(metadata)) AS n_metadata",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token files in the shared directory, then read back each document's metadata."""
    output_dir = new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir, ids=False)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the base rules and then the style rule cascade.

    The metrics are needed for every document and determine the base rules, so those apply first at no extra cost.
    """
    evaluated_df = rules.with_text_measures(
        rules.apply_rules(
            read_corpus_table(spark, data_dir, "documents"), rules.STYLE_RULES
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        expr("NOT base_failed AND kept AS kept"),
    )
