from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import DEC, NOV
from tillhouse.model.spec import (
    Field,
    Table,
    index_by_name,
    entity_table,
    with_partitioning,
    link,
    plain_table,
    text,
)
from tillhouse.model.warehouse import VALIDITY_FIELDS
from tillhouse.operators.rejects import reject_when, with_rejection
from tillhouse.sources.files import FileSystem
from tillhouse.sources.store import ConstraintViolation, TableStore, append, overwrite

SHELVES = entity_table(
    "shelves", "shelf_id", text("aisle", 3), Field("bay"), key=("aisle", "bay")
)
BOXES = entity_table(
    "boxes",
    "box_id",
    link("shelf_id", "shelves", required=False),
    Field("size", "int", rule="size > 0", default="5"),
)
LABELS = Table("labels", (Field("box"), *VALIDITY_FIELDS), history_of="box")
TABLES = index_by_name(SHELVES, BOXES, LABELS)


@pytest.fixture
def store(spark, target):
    store = TableStore(spark, target, TABLES)
    store.apply("shelves", append(make_shelves_df(spark, (1, "a", None))))
    return store


def make_shelves_df(spark, *rows):
    return spark.createDataFrame(rows, SHELVES.schema)


def test_written_rows_are_not_visible_until_published(spark, store, target):
    reader = TableStore(spark, target, TABLES)
    part = store.write("shelves", append(make_shelves_df(spark, (2, "b", None))))
    before_publish = reader["shelves"]
    assert_rows_equal(before_publish, [(1,)], "shelf_id")
    store.publish("shelves", part, {"step": ["done"]})
    assert_rows_equal(reader["shelves"], [(1,), (2,)], "shelf_id")
    assert_rows_equal(before_publish, [(1,)], "shelf_id")
    assert reader.version("shelves").progress == {"step": ["done"]}


def test_unpublished_table_is_empty_with_declared_schema(store):
    assert not store.exists("boxes")
    assert store["boxes"].dtypes == [
        ("box_id", "bigint"),
        ("shelf_id", "bigint"),
        ("size", "int"),
    ]
    assert store["boxes"].isEmpty() and store.quarantine().isEmpty()


def test_defaults_fill_omitted_columns_but_not_nulls(spark, store):
    store.apply("boxes", append(spark.createDataFrame([(1,)], "box_id long")))
    store.apply("boxes", append(spark.createDataFrame([(2, 1, None)], BOXES.schema)))
    assert_rows_equal(store["boxes"], [(1, None, 5), (2, 1, None)])


@pytest.mark.parametrize(
    ("table", "rows", "finding"),
    [
        (SHELVES, [(2, None, None)], "missing:aisle"),
        (SHELVES, [(2, "😀😀😀😀", None)], "too_long:aisle"),
        (SHELVES, [(2, "b", None), (2, "c", None)], "repeated:shelf_id"),
        (SHELVES, [(2, "b", None), (3, "b", None)], "repeated:aisle,bay"),
        (SHELVES, [(1, "b", None)], "used_before:shelf_id"),
        (BOXES, [(1, 1, 0)], "not_allowed:size"),
        (BOXES, [(1, 9, 1)], "dangling:shelf_id 9"),
        (
            LABELS,
            [("x", NOV, None, True), ("x", DEC, None, True)],
            "several_open_versions x",
        ),
        (LABELS, [("x", NOV, DEC, False)], "no_open_version x"),
    ],
)
def test_rows_violating_constraints_are_not_published(
    spark, store, table, rows, finding
):
    version_before = store.version(table.name)
    with pytest.raises(ConstraintViolation, match=finding):
        store.apply(table.name, append(spark.createDataFrame(rows, table.schema)))
    assert store.version(table.name) == version_before


def test_similar_but_distinct_keys_pass_validation(spark, store):
    rows = [
        (2, "b", None),
        (3, "b", "null"),
        (4, "b", ""),
        (5, "b c", "d"),
        (6, "b", "c d"),
        (7, "😀😀😀", None),
    ]
    assert store.apply("shelves", append(make_shelves_df(spark, *rows))).count() == 7


def test_deleted_row_id_is_not_reused(spark, store):
    store.apply("shelves", append(make_shelves_df(spark, (10**12, "z", None))))
    store.apply("shelves", overwrite(store["shelves"].filter("shelf_id = 1")))
    [(assigned_id,)] = collect_rows(
        store.with_ids("shelves", make_shelves_df(spark, (None, "n", None))), "shelf_id"
    )
    assert assigned_id > 10**12


def test_rerunning_load_replaces_only_its_own_quarantined_rows(spark, store):
    def run_load(name, aisle):
        rejected = with_rejection(
            reject_when(make_shelves_df(spark, (99, aisle, None)), closed="true"),
            "delivery",
            ["aisle"],
        )
        store.apply("shelves", append(rejected), load=name)

    run_load("first", "x")
    run_load("second", "y")
    run_load("second", "z")
    expected = [
        ("delivery", "closed", '{"aisle":"x"}'),
        ("delivery", "closed", '{"aisle":"z"}'),
    ]
    assert_rows_equal(store.quarantine(), expected, "source", "reason", "record")
    assert store.version("shelves").highest_id == 1


def test_compaction_rewrites_linked_files_and_supersedes_old_parts(
    spark, store, tmp_path
):
    make_shelves_df(spark, (2, "b", None)).write.parquet(str(tmp_path / "outside"))
    store.link("shelves", str(tmp_path / "outside"))
    assert store.superseded_folders("shelves") == []
    compacted = store.compact("shelves")
    [old_folder] = store.superseded_folders("shelves")
    assert_rows_equal(compacted, [(1,), (2,)], "shelf_id")
    assert Path(old_folder).exists() and not any(
        old_folder in file or "outside" in file for file in compacted.inputFiles()
    )
    assert store.superseded_folders("shelves", keep=2) == []


def test_read_fails_on_schema_mismatch(spark, store, target):
    mismatched_table = replace(SHELVES, fields=SHELVES.fields[:2])
    with pytest.raises(ValueError, match="another schema"):
        TableStore(spark, target, index_by_name(mismatched_table))["shelves"]


def test_publish_fails_on_concurrent_write_conflict(spark, store, target):
    part = store.write("shelves", append(make_shelves_df(spark, (2, "b", None))))
    TableStore(spark, target, TABLES).apply(
        "shelves", append(make_shelves_df(spark, (2, "c", None)))
    )
    with pytest.raises(FileExistsError):
        store.publish("shelves", part)
    assert_rows_equal(store["shelves"], [("a",), ("c",)], "aisle")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystem(spark)
    path = str(tmp_path / "note")
    fs.create_text(path, "é")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "other")
    assert fs.read_text(path) == "é"


def test_failed_validation_saves_all_violations(spark, store):
    with pytest.raises(ConstraintViolation) as exc_info:
        store.apply(
            "boxes",
            append(spark.range(2, 52).selectExpr("id AS box_id", "id AS shelf_id")),
        )
    violations = spark.read.parquet(str(exc_info.value).rpartition(" ")[2])
    assert_rows_equal(
        violations, [("dangling:shelf_id", str(shelf_id)) for shelf_id in range(2, 52)]
    )


def test_partitions_are_read_and_overwritten_independently(spark, target):
    store = TableStore(
        spark,
        target,
        index_by_name(with_partitioning(plain_table("numbers", id="bigint"), "id % 3")),
    )
    store.apply("numbers", append(spark.range(-1, 4)))
    store.apply("numbers", append(spark.range(4, 5)))
    assert_rows_equal(store.read("numbers", [1, -1]), [(-1,), (1,), (4,)])
    store.apply("numbers", overwrite(spark.range(7, 9), sections=[0, 1]))
    assert_rows_equal(store["numbers"], [(-1,), (2,), (7,), (8,)])
    assert (
        len(store.version("numbers").parts) == 2
        and len(store.superseded_folders("numbers")) == 3
    )
