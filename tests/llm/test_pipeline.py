import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    random_text,
)
from tests.llm.test_quality_classifier import junk_text
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.session import checkpoint

FOOTER = random_text("footer", 12)
QUESTION = random_text("question", 15)
CLEAN_DOCS = [(i, random_text(i)) for i in range(60)]
JUNK_DOCS = [(i, junk_text(i)) for i in range(100, 140)]
DOCS_WITH_FOOTER = [(i, f"{random_text(i)}\n{FOOTER}") for i in range(200, 212)]
EXACT_DUPLICATES = [(i, random_text("mirrored")) for i in range(300, 312)]
NEAR_DUPLICATES = [
    (i, mutate_text(random_text("near", 300), i, 1)) for i in range(400, 404)
]
CONTAMINATED_DOCS = [(500, f"{random_text(500)} {QUESTION} {random_text(501)}")]


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).selectExpr(
        "*", "key AS lang", "key AS source", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:40]] + [
        (doc_id, 0, 0) for doc_id, _ in JUNK_DOCS[:30]
    ]
    rows = (
        CLEAN_DOCS
        + JUNK_DOCS
        + DOCS_WITH_FOOTER
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_DOCS
    )
    make_corpus_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_only_clean_distinct_documents_are_packed(spark, folder):
    expected = [row[:1] for row in CLEAN_DOCS + DOCS_WITH_FOOTER + NEAR_DUPLICATES[:1]]
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected, "doc_id")


def test_line_dedup_rewrites_text_and_length(spark, folder):
    cleaned_df = corpus_pipeline.dedupe_lines(
        spark,
        make_corpus_df(spark, DOCS_WITH_FOOTER + EXACT_DUPLICATES + EDGE_CASE_ROWS[:2]),
        folder,
    )
    expected = [
        (i, random_text(i), len(random_text(i))) for i, _ in DOCS_WITH_FOOTER
    ] + [(9001, None, None), (9002, "", 0)]
    assert_rows_equal(cleaned_df, expected, "doc_id", "text", "n_chars")


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_ROWS], ids=["empty", "odd"]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, folder, rows):
    docs = input_df = make_corpus_df(spark, rows)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = checkpoint(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    assert_rows_equal(
        packing_stage(spark, docs, folder).filter("piece = 0"),
        collect_rows(docs, "doc_id"),
        "doc_id",
    )
    assert docs.filter("doc_id IN (9006, 9007)").count() == (3 if rows else 0)
