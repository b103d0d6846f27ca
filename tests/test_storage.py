import datetime as dt
from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from rosterlens.sources import storage
from rosterlens.sources.copies import copy_samples, copy_table
from rosterlens.sources.folders import write_files
from rosterlens.sources.tables import (
    append_table,
    create_local_df,
    overwrite_partitions,
    get_table_properties,
    overwrite_table,
    replace_table,
)
from rosterlens.workspace import (
    Workspace,
    materialize,
    materialize_concurrently,
    scratch,
    get_shared_folder,
)
from tests.support import assert_same_rows, collect_rows


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    stored_dfs = materialize(spark.range(3)), replace_table(
        spark.range(3), Workspace(spark, "test").table("ids")
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        storage.resolve_filesystem(checkpoint_dir)[1] in unquote(uri)
        for df in stored_dfs
        for uri in df.inputFiles()
    )


def test_scratch_deletes_temp_files_and_preserves_retained_data(spark):
    with scratch(spark) as retain:
        temp_df, _ = materialize_concurrently(spark.range(3), spark.range(1))
        temp_files = temp_df.inputFiles()
        retained_df = retain(temp_df)
    assert retained_df.count() == 3 and not any(map(storage.exists, temp_files))


def test_move_file_across_filesystems(tmp_path, monkeypatch):
    (tmp_path / "store").mkdir()
    destination_fs = fs.SubTreeFileSystem(str(tmp_path / "store"), fs.LocalFileSystem())
    monkeypatch.setitem(
        storage._filesystem_cache, "other://store/", (destination_fs, "")
    )
    (tmp_path / "a.csv").write_text("content")
    storage.move_file(str(tmp_path / "a.csv"), "other://store/new/a.csv")
    assert {path: path.read_text() for path in tmp_path.rglob("*.*")} == {
        tmp_path / "store/new/a.csv": "content"
    }


def test_checkpoint_dir_is_required_except_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"file:{path}"),
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    context.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    context.master = "local[2]"
    assert (
        [None, get_shared_folder(session)]
        == [None, get_shared_folder(session)]
        == checkpoint_dirs
    )


def test_paths_without_scheme_resolve_to_default_filesystem(spark, settings):
    assert storage.qualify_path(spark, "/data/a b/") == "file:/data/a b"
    settings({"fs.defaultFS": "hdfs://names:8020"})
    assert storage.qualify_path(spark, "/data/a b") == "hdfs://names:8020/data/a b"
    assert storage.qualify_path(spark, "s3a://bucket/key") == "s3a://bucket/key"
    with pytest.raises(ValueError, match="absolute"):
        storage.qualify_path(spark, "data")


@pytest.mark.parametrize(
    "uri", ["/a b/c%20#?.csv", "file:/a b/c%20#?.csv", "file:///a b/c%20#?.csv"]
)
def test_resolve_filesystem_preserves_special_characters(uri):
    assert storage.resolve_filesystem(uri)[1] == "/a b/c%20#?.csv"


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    storage.write_bytes(str(tmp_path / "report.gz"), b"earlier")
    with pytest.raises(OSError), storage.create_file(
        str(tmp_path / "report.gz")
    ) as stream:
        stream.write(b"half")
        raise OSError("disk full")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("report.gz", b"earlier")
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_df(
        spark, [("a/../../outside.csv", b"x")], "file_path string, content binary"
    )
    with pytest.raises(Exception, match="leads out of the folder"):
        write_files(files_df, str(tmp_path / "landing"))
    assert list(tmp_path.iterdir()) == []


def test_writes_match_columns_by_name_and_reject_schema_mismatch(spark, table_name):
    table = table_name("pairs")
    append_table(create_local_df(spark, [(1, 2)], "a int, b int"), table)
    assert_same_rows(
        append_table(create_local_df(spark, [(4, 3)], "b int, a int"), table),
        [(1, 2), (3, 4)],
    )
    with pytest.raises(ValueError, match="has the columns"):
        overwrite_table(create_local_df(spark, [(5, 6)], "a int, c int"), table)
    assert collect_rows(
        overwrite_table(create_local_df(spark, [(6, 5)], "b int, a int"), table)
    ) == [(5, 6)]


def test_failed_replace_preserves_existing_table(spark, table_name):
    table = table_name("ids")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('broken row'), id) AS id"
    )
    replace_table(spark.range(1), table)
    with pytest.raises(Exception, match="broken row"):
        replace_table(failing_df, table)
    assert collect_rows(
        replace_table(spark.table(table).selectExpr("id + 1 AS `No. %`"), table)
    ) == [(1,)]


def test_rerun_ignores_uncommitted_files_from_killed_write(spark):
    workspace = Workspace(spark, "test")
    with pytest.raises(Exception, match="broken row"):
        append_table(
            spark.range(1).selectExpr("bigint(raise_error('broken row')) AS id"),
            workspace.table("ids"),
        )
    # Simulate a killed job, which cannot clean up the output of its completed tasks.
    task_output_dir = workspace.path(
        "tables/ids/_temporary/0/task_202401270000_0001_m_000000"
    )
    with storage.create_file(f"{task_output_dir}/part-00000.parquet") as stream:
        pq.write_table(pa.table({"id": [0]}), stream)
    assert collect_rows(append_table(spark.range(1), workspace.table("ids"))) == [(0,)]


def test_overwrite_partitions_preserves_other_partitions_and_session_config(
    spark, table_name
):
    table = table_name("weeks")
    for rows in ([(1, 1), (2, 2)], [(3, 2)], []):
        overwrite_partitions(
            create_local_df(spark, rows, "id int, week int"), table, ["week"]
        )
    assert_same_rows(spark.table(table), [(1, 1), (3, 2)])
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_copy_table_replaces_destination_rows_and_schema(spark, table_name):
    source = table_name("source")
    destination = table_name("destination")
    replace_table(
        create_local_df(spark, [("",), ("",), (None,)], "text string"), source
    )
    replace_table(spark.range(9), destination)
    for _ in range(2):
        assert_same_rows(
            copy_table(spark, source, destination), [("",), ("",), (None,)]
        )
    assert copy_table(spark, source, source).count() == 3


def test_failed_copy_preserves_destination_and_leaves_no_staging_table(spark, tmp_path):
    destination = Workspace(spark, "test").table("copy")
    spark.range(1000, numPartitions=2).write.parquet(str(tmp_path / "source"))
    copy_table(spark, str(tmp_path / "source"), destination)
    # Add a deliberately corrupt Parquet file to make the copy fail.
    (tmp_path / "source" / "part-9.parquet").write_bytes(b"not Parquet at all")
    with pytest.raises(Exception, match="part-9.parquet"):
        copy_table(spark, str(tmp_path / "source"), destination)
    assert spark.table(destination).count() == 1000
    assert [
        table.name
        for table in spark.catalog.listTables(destination.split(".")[0])
        if table.namespace
    ] == ["copy"]


@pytest.mark.parametrize("clause", ["", "PARTITIONED BY (part)", "LOCATION '{folder}'"])
def test_overwrite_table_preserves_metadata_and_keeps_rows_on_failure(
    spark, tmp_path, table_name, clause
):
    table = table_name("export")
    metadata_ddl = "COMMENT 'for \\'payroll\\'' TBLPROPERTIES (team = 'pay')"
    spark.sql(
        f"CREATE TABLE {table} (id int, part int) USING parquet {clause.format(folder=tmp_path)} {metadata_ddl}"
    )
    overwrite_table(spark.range(3).selectExpr("id", "1 AS part"), table)
    with pytest.raises(Exception, match="broken row"):
        overwrite_table(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken row'), id) AS id", "1 AS part"
            ),
            table,
        )
    assert_same_rows(spark.table(table), [(0, 1), (1, 1), (2, 1)])
    assert collect_rows(
        overwrite_table(spark.range(1).selectExpr("2 AS part", "id"), table)
    ) == [(0, 2)]
    assert (
        get_table_properties(spark, table),
        spark.catalog.getTable(table).description,
    ) == ({"team": "pay"}, "for 'payroll'")


def test_copy_samples_overwrites_on_rerun(spark, table_name):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    tables = {
        "dated": create_local_df(
            spark, [(days[0],)] * 5 + [(days[1],)], "trans_dt date"
        ),
        "plain": spark.range(9),
    }
    for day, expected_counts in zip(days, ([3, 3], [1, 3])):
        copy_samples(tables, table_name("sample_"), day, row_count=3)
        assert [
            spark.table(table_name(f"sample_{name}")).count() for name in tables
        ] == expected_counts
