import csv
import io
import random

import pytest

from kerbline.plans.records import ingest_folder
from kerbline.sources import csv_files
from kerbline.sources.csv_files import HEADER, MISSING_VALUES
from kerbline.sources.outputs import Outputs
from kerbline.sources.replay import restore_export_files
from kerbline.sources.schemas import EXPORT_FIELDS, RECORD_FIELDS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    make_df,
    record,
)

TEXT_FIELDS = [
    name for name, data_type in RECORD_FIELDS.items() if data_type == "string"
]


def noisy_records(alphabet: list[str]) -> list[dict]:
    """Generate records with random string fields drawn from `alphabet` to exercise CSV special characters."""
    rng = random.Random(5)
    return [
        record(
            record_id,
            **{
                name: "".join(rng.choices(alphabet, k=rng.randrange(5)))
                for name in TEXT_FIELDS
            },
        )
        for record_id in range(1500)
    ] + [record(-1, location='"long", ' * 30_000)]


def nullify_missing_values(records: list[dict]) -> list[dict]:
    return [
        {
            name: None if value in MISSING_VALUES else value
            for name, value in row.items()
        }
        for row in records
    ]


def to_csv_line(fields: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.DictWriter(buffer, EXPORT_FIELDS, quoting=quoting, lineterminator="").writerow(
        fields
    )
    return buffer.getvalue()


def test_ingest_preserves_exported_values(spark, tmp_path):
    records = noisy_records(
        ['"', ",", " ", "\t", "\\", "'", "#", "a", "\ra", "📍", "NA", "null"]
    )
    lines = [
        to_csv_line(row, [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][i % 2])
        for i, row in enumerate(records)
    ]
    (tmp_path / "export.csv").write_text(
        "\r\n".join([HEADER, *lines]), encoding="utf-8-sig"
    )
    expected_df = make_df(spark, nullify_missing_values(records)).select(*RECORD_FIELDS)
    assert_same_rows(ingest_folder(spark, str(tmp_path)), expected_df)


def test_every_line_is_loaded_skipped_or_quarantined(spark, tmp_path):
    valid = to_csv_line(record(1))
    # Synthetic examples of the kinds of malformed lines seen in exports.
    malformed = [
        " ",
        valid[:-1],
        valid + ",",
        valid + '"open',
        '"1"x' + valid[1:],
        "#REF" + valid[1:],
        valid[1:],
    ]
    malformed += ["1.0" + valid[1:], str(2**63) + valid[1:]]
    non_numeric = [
        to_csv_line(record(2, latitude=text))
        for text in ("13 N", "Infinity", "13d", "0x1p3", "NaN")
    ]
    export_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    export_dir.mkdir()
    (export_dir / "week 1+2.csv").write_text(
        "\n".join([HEADER, valid, "", *malformed, HEADER, valid, *non_numeric])
    )

    loaded_df = ingest_folder(spark, str(export_dir), str(output_dir))
    assert collect_column(loaded_df, "latitude", order_by="record_id") == [
        13.0,
        13.0,
    ] + [None] * len(non_numeric)
    quarantined = Outputs(spark, output_dir).read_table("export_quarantine").collect()
    assert sorted(quarantined) == sorted(("week 1+2.csv", line) for line in malformed)


def test_archived_files_are_restored_in_line_order(spark, tmp_path, many_partitions):
    lines = [
        (-line_number, "big.csv", line_number, f"line {line_number}")
        for line_number in range(1, 400)
    ]
    restore_export_files(make_df(spark, sorted(lines), "export_lines"), str(tmp_path))
    part_files = sorted(tmp_path.glob("*/part-*"))
    assert len(part_files) > 1
    assert "".join(part.read_text() for part in part_files).splitlines() == [
        line[-1] for line in lines
    ]


def test_csv_round_trip_preserves_line_breaks(spark, tmp_path):
    records = noisy_records(['"', ",", " ", "\\", "#", "\n", "\r", "a", "📍", "None"])
    csv_files.write_violations_csv(make_df(spark, records), str(tmp_path / "extract"))
    expected_df = make_df(spark, nullify_missing_values(records)).select(*RECORD_FIELDS)
    assert_same_rows(
        csv_files.read_violations_csv(spark, str(tmp_path / "extract")), expected_df
    )


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_large_file_in_multiple_partitions(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *(to_csv_line(record(i)) for i in range(900))])
    )
    records_df = csv_files.read_violations_csv(spark, f"{tmp_path}/a.csv").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_by_record = collect_by_key(records_df, "record_id", "task")
    assert (
        sorted(partition_by_record) == list(range(900))
        and len(set(partition_by_record.values())) > 5
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_assigns_ids_in_file_order_when_id_column_is_missing(
    spark, tmp_path, small_splits, multiline
):
    columns = ["extra.column", *reversed(list(RECORD_FIELDS)[1:])]
    for filename, record_ids in {
        "a.csv": range(1, 50),
        "b.csv": range(50, 900),
    }.items():
        with open(tmp_path / filename, "w", newline="") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(map(record, record_ids))
    records_df = csv_files.read_violations_csv(spark, str(tmp_path), multiline)
    assert collect_by_key(records_df, "record_id", "vehicle_number") == {
        i: f"PLATE-{i}" for i in range(1, 900)
    }


def test_rejects_csv_with_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER.replace("latitude", "lat") + "\n")
    with pytest.raises(ValueError, match="latitude"):
        csv_files.read_violations_csv(spark, str(tmp_path))
