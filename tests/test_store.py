from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbline.sources import scratch, store
from kerbline.sources.files import Folder
from kerbline.sources.outputs import STAGED, SUPERSEDED, Outputs
from kerbline.sources.store import StoredTable
from tests.support import collect_by_key, collect_column, make_df, read_published_json

DAYS_SCHEMA = "n long, day string"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3), run="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1).select(
                F.raise_error(F.lit("stopped")).cast("long").alias("id")
            ),
            run="second",
        )
    assert collect_column(table.read(), "id") == [0, 1, 2]
    assert table.properties["run"] == "first"


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    spark.range(9).write.parquet(str(tmp_path / "v2-abc123"))
    (tmp_path / "_commits" / "v2-abc123.draft").write_text("{")
    assert collect_column(table.read(), "id") == [0, 1]
    assert table.superseded_folders() == [str(tmp_path / "v2-abc123")]
    table.replace(spark.range(3))
    assert collect_column(table.read(), "id") == [0, 1, 2]


def test_only_specified_partitions_are_replaced(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(
        make_df(spark, [(1, "a"), (2, "b: 100%"), (3, "c")], DAYS_SCHEMA),
        partition_by="day",
    )
    original_files = table.read(["a"]).inputFiles()
    table.replace_partitions(
        make_df(spark, [(4, "b: 100%"), (5, "d")], DAYS_SCHEMA),
        "day",
        ["b: 100%", "c", "d"],
    )
    assert collect_by_key(table.read(), "day", "n") == {"a": 1, "b: 100%": 4, "d": 5}
    assert table.read(["a"]).inputFiles() == original_files
    assert table.read(["c"]).collect() == []
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(make_df(spark, [(6, "a")], DAYS_SCHEMA), "day", ["d"])


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_KEPT", 2)
    (tmp_path / "notes.txt").write_text("someone else's")
    StoredTable(spark, tmp_path).replace(spark.range(1))
    table = StoredTable(spark, tmp_path)
    for n in range(2, 6):
        table.replace(spark.range(n))
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "_commits",
        "notes.txt",
        "v1",
        "v4",
        "v5",
    ]
    assert table.read().count() == 5


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_records_are_written_in_order_with_explicit_nulls(
    spark, tmp_path, many_partitions
):
    rows = [{"n": n, "day": [None, ' "É" 📍\n'][n % 2]} for n in range(200)]
    outputs = Outputs(spark, tmp_path)
    outputs.write_records(
        "report", make_df(spark, [(999, "earlier run")], DAYS_SCHEMA), "n"
    )
    outputs.write_records("report", make_df(spark, rows[::-1], DAYS_SCHEMA), "n")
    assert read_published_json(tmp_path, "report") == rows


def test_publish_keeps_last_complete_output_and_archives_previous_versions(
    spark, tmp_path, monkeypatch
):
    outputs = Outputs(spark, tmp_path)
    original_move = Folder.move
    for n in (5, 3):
        outputs.write_records("report", spark.range(n), "id")
        outputs.write_document("summary", spark.range(1).select(F.array(F.lit(n))))

    def write_then_interrupt(path: str) -> None:
        spark.range(9).write.json(path)
        raise KeyboardInterrupt

    def interrupt_staged_move(folder, name, new_name):
        if name.startswith(STAGED):
            raise KeyboardInterrupt
        original_move(folder, name, new_name)

    with pytest.raises(KeyboardInterrupt):
        outputs.publish("report.json", write_then_interrupt)
    monkeypatch.setattr(Folder, "move", interrupt_staged_move)
    with pytest.raises(KeyboardInterrupt):
        outputs.write_records("report", spark.range(7), "id")

    assert collect_column(spark.read.json(str(tmp_path / "report.json")), "id") == [
        0,
        1,
        2,
    ]
    assert read_published_json(tmp_path, "summary") == [[3]]
    assert len(list((tmp_path / SUPERSEDED).glob("[rs]*"))) == 2


def test_scratch_tables_are_written_to_session_shared_folder(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(1)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
