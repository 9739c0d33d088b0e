"""Training corpus pipeline: filter by quality, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes the session, the output of the previous stage, and the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hazeline.llm.cotraining import classify_quality
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.frames import checkpoint_and_clean_shuffle
from hazeline.llm.near_duplicates import drop_near_duplicates
from hazeline.llm.pieces import encode_pieces
from hazeline.llm.pii import redact_pii
from hazeline.llm.queries import PIECE_MODEL, read_corpus_table, resolve_tokenizer_path
from hazeline.sources.folders import ScratchSpace, scratch_space

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic. Without labels, keep all."""
    return (
        classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    flagged_docs = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    has_pii = size("pii_spans") > 0
    redacted_columns = {
        "text": when(has_pii, col("redacted_text")).otherwise(col("text")),
        "n_chars": when(has_pii, length("redacted_text")).otherwise(col("n_chars")),
    }
    return redact_pii(docs).withColumns(redacted_columns).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into sampled SentencePiece ids that can be decoded back. Null text yields no ids."""
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    piece_count = size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", piece_count, "piece_ids", "lossless"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory.

    Intermediate checkpoints are deleted; only the final result is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_space(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = checkpoint_and_clean_shuffle(scratch, stage(spark, docs, sf_dir))
        return checkpoint_and_clean_shuffle(
            ScratchSpace(spark), final_stage(spark, docs, sf_dir)
        )
