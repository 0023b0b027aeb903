"""From raw documents to packed training sequences: quality filter, line dedup, near dedup, decontamination, packing.

Each stage takes the Spark session, the previous stage's output, and the corpus folder, which contains the labels and
the benchmark. Every stage except the last preserves its input columns, regardless of their names. Empty input produces
empty output. See each stage's docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_corpus_table, wrap_rows_in_struct
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.session import checkpoint


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep rows whose quality score meets the threshold. Scoring uses only the text and treats null as empty."""
    return docs.filter(
        jobs.train_quality_network(docs, folder).score() >= jobs.SCORE_THRESHOLD
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that occur in many documents, and recompute `n_chars` where the text changed.

    Documents reduced to whitespace are dropped. Unchanged documents are kept, even if null or empty.
    Rows with the same id count as one document towards a line's document frequency.
    """
    cleaned_df = jobs.remove_frequent_lines(wrap_rows_in_struct(docs, "doc_id", "text"))
    n_chars = F.expr("IF(n_dropped > 0, length(text), row.n_chars)")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    # Use explode instead of a filter: predicate pushdown would evaluate the line removal twice.
    should_keep = F.expr(r"n_dropped = 0 OR text RLIKE r'[^\x20\x09-\x0D]'")
    return cleaned_df.select(
        F.explode(F.when(should_keep, F.array(updated_row))).alias("row")
    ).select("row.*")


def dedupe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (at least 80% Jaccard similarity on five-word shingles).

    Duplicate rows are kept once. Null texts and texts without words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, folder, "benchmark"), jobs.BENCHMARK_WINDOW
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign each row's token pieces to positions in training sequences. Null or empty text yields one EOS token."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedupe_lines),
    ("jaccard_join", dedupe_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
