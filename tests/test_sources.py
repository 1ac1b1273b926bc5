"""Test all-or-nothing writes, atomic table replacement, scratch storage and SQL over files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from tests.rows import make_df, collect_sorted, write_file
from wakeline.sources.adhoc_sql import sql_over_files
from wakeline.sources.csv_files import read_csv
from wakeline.sources.filesystem import Storage
from wakeline.sources.scratch import (
    make_loop_materializer,
    materialize,
    get_checkpoint_dir,
    workspace,
)
from wakeline.sources.sinks import publishing, write_csv, write_parquet


def test_rerun_replaces_table_and_keeps_backup(spark, tmp_path):
    write_parquet(spark.range(3), tmp_path / "out")
    assert write_parquet(spark.range(2), tmp_path / "out").count() == 2
    (backup_path,) = tmp_path.glob("_out.previous-*")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_parquet(spark.range(3), tmp_path / "out")
    with pytest.raises(Exception, match="broken row"):
        write_parquet(
            spark.range(1).select(raise_error("broken row").cast("long")),
            tmp_path / "out",
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_publish_rolls_back_when_rename_fails(spark, tmp_path):
    write_parquet(spark.range(3), tmp_path / "out")
    with pytest.raises(Exception, match="draft"), publishing(
        spark, tmp_path / "out"
    ) as staging_path:
        assert not Storage(spark).exists(staging_path)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


@pytest.mark.parametrize(("renames_done", "rows"), [(1, 3), (2, 5)])
def test_next_run_recovers_from_crash_between_renames(
    spark, tmp_path, monkeypatch, renames_done, rows
):
    write_parquet(spark.range(3), tmp_path / "out")
    remaining_renames = [Storage.rename] * renames_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Storage, "rename", lambda *args: remaining_renames.pop()(*args))
        write_parquet(spark.range(5), tmp_path / "out")
    assert (tmp_path / "out").exists() == (renames_done == 2)
    with pytest.raises(InterruptedError), publishing(spark, tmp_path / "out"):
        assert spark.read.parquet(str(tmp_path / "out")).count() == rows
        raise InterruptedError
    assert len(list(tmp_path.glob("_out.*"))) == renames_done - 1


def test_loop_materializer_keeps_only_latest_table(spark):
    checkpoint = make_loop_materializer(spark, "counted")
    first_df = checkpoint(spark.range(1, numPartitions=1))
    (first_file,) = first_df.inputFiles()
    assert collect_sorted(checkpoint(first_df.select(col("id") + 1))) == [(1,)]
    assert not Storage(spark).exists(first_file)


def test_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "back\\",
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        "画",
        "text",
        None,
    ]
    df = make_df(spark, "id int, text string", list(enumerate(texts)))
    write_csv(df, tmp_path / "out")
    assert collect_sorted(
        read_csv(spark, tmp_path / "out", multiline=True, infer_types=True)
    ) == collect_sorted(df)


def test_pruning_quoted_column_does_not_shift_other_columns(spark, tmp_path):
    source = write_file(tmp_path / "in.csv", ["a,b,c,d", '1,"",kept,",7"'])
    assert collect_sorted(read_csv(spark, source).select("a", "c", "d")) == [
        ("1", "kept", ",7")
    ]


@pytest.mark.parametrize(
    ("source", "output", "allowed"),
    [
        ("in/*.csv", "in/merged", False),
        ("in/2023_*/part.csv", "in/x/../merged", False),
        ("in", "in/", False),
        ("in/deep/a.csv", "in", False),
        ("in/*.csv", "in2", True),
        ("in/a.csv", "in/table", True),
    ],
)
def test_outputs_may_not_overlap_inputs(spark, tmp_path, source, output, allowed):
    paths = f"{tmp_path}/{source}", f"file://{tmp_path}/{output}"
    if allowed:
        Storage(spark).refuse_overlap(*paths)
    else:
        with pytest.raises(ValueError, match="overlaps"):
            Storage(spark).refuse_overlap(*paths)


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    storage = Storage(spark)
    (materialized_file,) = materialize(
        spark.range(1, numPartitions=1), "kept"
    ).inputFiles()
    with workspace(spark) as checkpoint:
        (workspace_file,) = checkpoint(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.qualify(materialized_file).startswith(
        storage.qualify(get_checkpoint_dir(spark))
    )
    assert storage.exists(materialized_file) and not storage.exists(workspace_file)


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_sql_joins_csv_with_parquet_and_binds_time_range_parameters(spark, tmp_path):
    files = {
        "csv": {
            "visits": write_file(
                tmp_path / "visits.csv",
                ["id,at", "1,2022-04-02 12:30:00", "2,2022-04-02 13:00:00"],
            )
        },
        "parquet": {"people": tmp_path / "people"},
    }
    write_parquet(
        make_df(spark, "id int, name string", [(1, "one"), (2, "two")]),
        tmp_path / "people",
    )
    statement = """
        SELECT name FROM visits JOIN people USING (id)
        WHERE at::TIMESTAMP_NTZ >= :start AND at::TIMESTAMP_NTZ < :end"""
    assert collect_sorted(
        sql_over_files(
            spark, statement, **files, start="2022-04-02 12", end="2022-04-02 13"
        )
    ) == [("one",)]
    assert not spark.catalog.tableExists("visits")
    with pytest.raises(ValueError):
        sql_over_files(
            spark,
            statement,
            **files,
            start="2022-04-02 12' OR '1'='1",
            end="2022-04-02 13",
        )


def test_sql_preserves_existing_temp_views(spark, tmp_path):
    spark.range(7).createTempView("taken")
    with pytest.raises(AnalysisException):
        sql_over_files(
            spark,
            "SELECT * FROM taken",
            csv={"taken": write_file(tmp_path / "a.csv", ["id", "1"])},
        )
    assert spark.table("taken").count() == 7
    spark.catalog.dropTempView("taken")
