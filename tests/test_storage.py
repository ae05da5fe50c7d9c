"""Tests for folder datasets, catalog tables and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds

from tests.building import create_df
from tests.comparing import assert_rows_equal, values
from tests.crashing import crash_after_move
from tillflow.schemas import INT, build_schema
from tillflow.sources import files, scratch
from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.tables import Table, open_dataset
from tillflow.sources.upsert import collect_partition_dates

SCHEMA = build_schema(x=INT, part=INT)
ROWS = [(1, 1), (2, 2), (3, None)]
CRASH_POINTS = ["_writes/pending", ".parquet", "_writes/done"]


@pytest.fixture
def open_folder(spark, path):
    """Return a ``Folder`` factory. Each call simulates a new job run."""
    return lambda: Folder(spark, path("a folder"), SCHEMA, "part")


@pytest.fixture
def table(spark):
    with Scratch(spark) as scratch_space:
        yield Table(spark, scratch_space.table("things"))


def tenfold(rows):
    return rows.withColumn("x", col("x") * 10)


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_append_is_idempotent_after_crash(spark, open_folder, point):
    with crash_after_move(point):
        open_folder().append(create_df(spark, SCHEMA, ROWS), "batch-1")
    open_folder().append(create_df(spark, SCHEMA, ROWS), "batch-1")
    assert_rows_equal(spark.read.parquet(open_folder().path), ROWS)


@pytest.mark.parametrize("point", [*CRASH_POINTS, "_superseded"])
def test_rewrite_preserves_data_and_is_idempotent_after_crash(
    spark, open_folder, point
):
    open_folder().append(create_df(spark, SCHEMA, ROWS))
    with crash_after_move(point):
        open_folder().rewrite(tenfold, [1, None], "batch-1")
    assert set(values(open_folder().read(), "part")) == {1, 2, None}
    open_folder().rewrite(tenfold, [1, None], "batch-1")
    assert_rows_equal(open_folder().read(), [(10, 1), (2, 2), (30, None)])


@pytest.mark.parametrize("moves", range(1, 5))
def test_interrupted_replace_never_mixes_old_and_new_rows(spark, open_folder, moves):
    open_folder().append(create_df(spark, SCHEMA, ROWS), "batch-1")
    replacement_df = tenfold(create_df(spark, SCHEMA, ROWS))
    with crash_after_move("", moves):
        open_folder().replace(replacement_df)
    if Path(open_folder().path).exists():
        assert values(spark.read.parquet(open_folder().path), "x") in (
            [1, 2, 3],
            [10, 20, 30],
        )
    else:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            open_folder().read()
    assert open_folder().has_write("batch-1") and len(open_folder().rewrites()) == 1
    assert values(open_folder().read(), "x") == [10, 20, 30]


def test_multi_partition_write_recovers_after_crash(spark, open_folder):
    rows = [(n, n) for n in range(30)]
    open_folder().append(create_df(spark, SCHEMA, rows))
    with crash_after_move("_superseded", occurrence=10):
        open_folder().rewrite(tenfold, write_id="batch-1")
    open_folder().finish_interrupted()
    assert_rows_equal(open_folder().read(), [(x * 10, part) for x, part in rows])


def test_failed_write_leaves_data_unchanged(spark, open_folder):
    open_folder().append(create_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="broken task"):
        open_folder().rewrite(
            lambda rows: rows.withColumn("x", raise_error("broken task"))
        )
    assert_rows_equal(open_folder().read(), ROWS)


def test_replace_deletes_only_files_from_current_run(spark, open_folder):
    open_folder().append(create_df(spark, SCHEMA, ROWS))
    folder = open_folder()
    for x in (4, 5):
        folder.replace(create_df(spark, SCHEMA, [(x, 1)]))
    assert_rows_equal(folder.read(), [(5, 1)])
    superseded_paths = map(str, Path(folder.path, "_superseded").rglob("*.parquet"))
    assert values(spark.read.parquet(*superseded_paths), "x") == [1, 2, 3]


def test_replace_deletes_own_superseded_directory_unless_it_has_unmanaged_files(
    spark, open_folder
):
    folder = open_folder()
    for _ in range(3):
        folder.replace(create_df(spark, SCHEMA, ROWS))
    assert len(folder.superseded()) == 1
    Path(folder.path, "_note").write_text("not the job's")
    folder.replace(create_df(spark, SCHEMA, ROWS))
    assert [
        file.name
        for file in Path(folder.path, "_superseded").rglob("*")
        if file.is_file()
    ] == ["_note"]


def test_long_run_retains_only_its_latest_commit_markers(
    spark, open_folder, monkeypatch
):
    monkeypatch.setattr(files, "KEPT_NOTES", 2)
    open_folder().append(create_df(spark, SCHEMA, ROWS), "earlier-run")
    folder = open_folder()
    for write_id in "abc":
        folder.append(create_df(spark, SCHEMA, ROWS), write_id)
    assert [folder.has_write(write_id) for write_id in ("earlier-run", *"abc")] == [
        True,
        False,
        True,
        True,
    ]


def test_rejects_invalid_paths_write_ids_and_table_names(spark, path, open_folder):
    with pytest.raises(FileNotFoundError):
        open_dataset(spark, path("mistyped"), SCHEMA)
    with pytest.raises(ValueError, match="write id"):
        open_folder().has_write("../elsewhere")
    with pytest.raises(ValueError, match="not a table name"):
        Table(spark, "things; DROP TABLE others")


def test_table_supports_schema_evolution(spark, table):
    table.append(create_df(spark, "job long", [(10**15,), (None,)]))
    evolved_df = create_df(spark, "note string, job string", [("new", "")])
    with pytest.raises(TypeError, match="change its type first"):
        table.append(evolved_df)
    table.change_type("job", "string")
    table.append(evolved_df)
    assert_rows_equal(
        table.read(), [("1000000000000000", None), (None, None), ("", "new")]
    )


def test_interrupted_type_change_can_be_retried(spark, table):
    table.append(create_df(spark, "job long", [(1,), (2,)]))
    with crash_after_move("_superseded"):
        table.change_type("job", "string")
    Table(spark, table.name).change_type("job", "string")
    assert_rows_equal(table.read(), [("1",), ("2",)])


def test_table_data_persists_after_catalog_entry_is_dropped(spark, table):
    table.append(create_df(spark, SCHEMA, ROWS))
    spark.sql(f"DROP TABLE {table.name}")
    assert_rows_equal(Table(spark, table.name).read(), ROWS)


def test_reset_empties_table_and_changes_checkpoint_location(spark, table):
    table.reset()
    table.append(create_df(spark, SCHEMA, ROWS))
    Table(spark, table.name).reset()
    reset_table = Table(spark, table.name).accept(SCHEMA)
    assert reset_table.read().isEmpty()
    assert reset_table.checkpoint("/progress") != table.checkpoint("/progress")


def test_multi_table_reset_is_atomic(spark, table):
    names = table.name, f"{table.name}_too"
    for name in names:
        Table(spark, name).append(create_df(spark, SCHEMA, ROWS))
    with crash_after_move("_resets"):
        Table(spark, names[0]).reset(together_with=[Table(spark, names[1])])
    for name in names:
        assert Table(spark, name).accept(SCHEMA).read().isEmpty()
        assert Table(spark, name).checkpoint("/progress").endswith("/v2")


@pytest.mark.parametrize(
    ("layout", "copies"), [("USING orc", 1), ("USING parquet PARTITIONED BY (part)", 2)]
)
def test_append_uses_format_of_externally_created_table(spark, table, layout, copies):
    spark.sql(f"CREATE TABLE {table.name} (note string, X int, part int) {layout}")
    spark.sql(f"INSERT INTO {table.name} VALUES ('theirs', 0, 0)")
    for _ in range(2):
        table.append(create_df(spark, SCHEMA, ROWS), "batch-1")
    assert_rows_equal(
        spark.table(table.name),
        [("theirs", 0, 0), *[(None, *row) for row in ROWS] * copies],
    )


def test_externally_created_table_can_be_read_but_not_reset(spark, table):
    create_df(spark, SCHEMA, ROWS).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="does not keep its files"):
        table.reset()
    assert_rows_equal(table.read(), ROWS)


def test_scratch_uses_shared_directory_and_is_cleaned_up(spark):
    with Scratch(spark) as scratch_space:
        assert_rows_equal(scratch_space.keep(create_df(spark, SCHEMA, ROWS)), ROWS)
    shared_dir = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_space.root.startswith(shared_dir)
    assert not HadoopFileSystem(spark, shared_dir).exists(scratch_space.root)


def test_transient_scratch_deletes_only_its_own_directories(spark):
    def create_scratch_dir() -> Path:
        scratch_dir = Path(Scratch(spark).root.removeprefix("file:"))
        scratch_dir.mkdir()
        return scratch_dir

    existing_dir = create_scratch_dir()
    with scratch.transient_scratch(), ThreadPoolExecutor(1) as pool:
        own_dir = create_scratch_dir()
        other_thread_dir = pool.submit(create_scratch_dir).result()
    assert (existing_dir.exists(), own_dir.exists(), other_thread_dir.exists()) == (
        True,
        False,
        True,
    )


def test_scratch_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tillflow.neverSet")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        Scratch(spark)


def test_out_of_range_timestamp_raises_instead_of_being_dropped(spark):
    with pytest.raises(Exception, match="outside the years 1 to 9999"):
        collect_partition_dates(
            spark.range(1).select(timestamp_seconds(lit(10**12)).alias("time")),
            time=[0],
        )
