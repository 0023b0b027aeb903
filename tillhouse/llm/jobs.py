"""Jobs that run each operator with its production parameters on a corpus directory.

The directory contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`; see `corpus` for the schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.jaccard_join import find_near_duplicates
from tillhouse.llm.line_dedup import LineIndex
from tillhouse.llm.packing import pack, token_pieces
from tillhouse.llm.quality_classifier import QualityNetwork, fit_quality_network
from tillhouse.llm.quality_rules import apply_rules, calibrate, text_statistics
from tillhouse.llm.secret_scan import PATTERNS, TAGGED_KIND, fit_secret_scanner
from tillhouse.llm.sharding import hilbert_shards
from tillhouse.llm.tokens import token_count, tokenizer_path
from tillhouse.llm.toxicity import fit_toxicity_classifier
from tillhouse.session import checkpoint, compute_aggregates, resolve_output_dir

SCORE_THRESHOLD = 0.3
QUALITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS string)) % 5 = 0"
TOXICITY_HOLDOUT_FILTER = "crc32(CAST(doc_id AS string)) % 4 = 2"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
BENCHMARK_WINDOW = 10
FREQUENT_LINE_MIN_DOCUMENTS = 10
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "size")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model trained on the labels in an 80% training split."""
    docs = read_corpus_table(spark, folder, "documents")
    return _predictions(
        docs, train_quality_network(docs, folder).score(), QUALITY_HOLDOUT_FILTER
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    counts_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        F.expr("CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes"),
        token_count("text", tokenizer_path(COUNTING_TOKENIZER)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the positive labels in a 75% training split.

    Negative labels are not used as training examples. They only contribute to the class prior.
    """
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").filter(
        f"NOT {TOXICITY_HOLDOUT_FILTER} AND toxic IN (0, 1)"
    )
    prior = compute_aggregates(labels, share="coalesce(avg(toxic), 0)")["share"]
    classifier = fit_toxicity_classifier(
        docs.filter(f"NOT {TOXICITY_HOLDOUT_FILTER}"), labels.filter("toxic = 1"), prior
    )
    return _predictions(docs, classifier.score(), TOXICITY_HOLDOUT_FILTER)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by benchmark n-grams and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove frequent lines from each document and return line counts and a checksum of the remaining text."""
    cleaned_df = remove_frequent_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language rules calibrated on the quality labels."""
    statistics = checkpoint(
        text_statistics(read_corpus_table(spark, folder, "documents"), stratum="lang")
    )
    labels = read_corpus_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_rules(statistics, calibrate(statistics, labels))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, percent=90
    ).drop("text_hash")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the spans that contain a credential in each document."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_corpus_table(spark, folder, "documents")
    pattern_spans_expr = f"filter(found, span -> span.kind <> '{TAGGED_KIND}')"
    return docs.select(
        "doc_id", fit_secret_scanner(docs).spans().alias("found")
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(found, span -> span.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql(pattern_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and assign each piece a training sequence and an offset."""
    return build_packing_manifest(read_corpus_table(spark, folder, "documents"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of equal row count along a Hilbert curve over language, source and size."""
    metadata_df = read_corpus_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return hilbert_shards(metadata_df, SHARD_DIMENSIONS, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def train_quality_network(docs: DataFrame, folder: str) -> QualityNetwork:
    """Train the quality network on `docs` using the labels in `folder`, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels").filter(
        f"NOT {QUALITY_HOLDOUT_FILTER}"
    )
    return fit_quality_network(docs, labels.selectExpr("doc_id", "quality AS label"))


def remove_frequent_lines(docs: DataFrame) -> DataFrame:
    """Build a new line index from `docs` and use it to remove their frequent lines."""
    index = LineIndex(
        docs.sparkSession,
        resolve_output_dir(docs.sparkSession),
        FREQUENT_LINE_MIN_DOCUMENTS,
    )
    index.insert(docs)
    return index.dedupe(docs)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token IDs with a checksum."""
    pieces = token_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _predictions(docs: DataFrame, score: Column, holdout_filter: str) -> DataFrame:
    scored_df = docs.select(
        "doc_id", F.expr(holdout_filter).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
