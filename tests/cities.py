"""Builders for small synthetic datasets: one full of edge cases and one with no records."""

from __future__ import annotations

import csv
import datetime
import io
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from kerbline.default_weights import OFFENCE_SEVERITIES, VEHICLE_FOOTPRINTS
from kerbline.sources.csv_files import HEADER
from kerbline.sources.schemas import EXPORT_FIELDS, TABLE_SCHEMAS
from tests.support import make_arrow_table, in_cell, record

START = datetime.datetime(2025, 11, 20, tzinfo=datetime.UTC)
INDIA = datetime.timezone(datetime.timedelta(minutes=330))

EDGE_CASE_VALUES = {
    "created_datetime": [
        None,
        "",
        "soon",
        "2026-02-30 04:10:00+00",
        "2026-01-05",
        " 2026-01-05 08:00:00",
    ],
    "modified_datetime": [None, "########", "2026-01-12 25:61:00+00"],
    "latitude": [None, math.nan, 0.0, -0.0, 12.7, 13.3, 13.3001, math.inf],
    "longitude": [None, math.nan, 77.3, 77.9, 13.0],
    "vehicle_number": [None, "", "fleet-1", "FLEET-1 "],
    "vehicle_type": [None, "", "car", "Others", "HANDCART"],
    "violation_type": [
        None,
        "[]",
        "NO PARKING",
        '["NO PARK',
        '["NO PARKING",7]',
        '"DOUBLE PARKING"',
        '["UNLISTED"]',
        """ [ 'NO PARKING' , "IN DOCTOR'S BAY, [TIMED]", 'NO PARKING', ""] """,
        r"""['NO PARKING', 'IT\'S "SO"', "A\\B\"C", "D\EÉ"]""",
    ],
    "validation_status": [
        None,
        "rejected",
        "duplicate",
        "Rejected",
        "processing",
        "unreviewed",
    ],
    "police_station": [None, "", "Unknown", "all", "mill lane", "Étang Market"],
    "location": [
        None,
        "",
        "No commas",
        ' "Quoted, inner", (E. side) ',
        "📍" * 60,
        "Two\nlines",
        "～",
    ],
    "junction_name": ["No Junction", "J1", "j1"],
}


def write_city(data_dir: Path, **tables: list) -> str:
    """Write the given tables as Parquet. Omitted tables are empty, except weight tables, which use the defaults."""
    weights = {
        "offence_severities": [
            *OFFENCE_SEVERITIES.items(),
            ("DEFECTIVE NUMBER PLATE", 0),
        ],
        "vehicle_weights": list(VEHICLE_FOOTPRINTS.items()),
    }
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table((weights | tables).get(name, []), name),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_city(data_dir: Path) -> str:
    rng = random.Random(7)
    records = make_edge_case_records(rng, 2400)
    nodes, edges = _make_road_map(rng)
    return write_city(
        data_dir,
        violations=records,
        violation_updates=make_edge_case_updates(rng, records, 300),
        export_lines=_make_export_lines(rng, records[:200]),
        road_nodes=nodes,
        road_edges=edges,
        patrol_visits=_make_patrol_visits(rng),
    )


def make_edge_case_records(rng: random.Random, n: int) -> list[dict]:
    """Generate records across 60 cells and ten weeks. A third duplicate one event, and a third share one plate."""
    records = []
    for i in range(n):
        new_record = _random_record(rng, 1000 * i - 5000)
        if i and rng.random() < 0.4:
            original = records[0] if rng.random() < 0.85 else rng.choice(records)
            new_record |= {
                key: original[key]
                for key in (
                    "created_datetime",
                    "latitude",
                    "longitude",
                    "vehicle_number",
                )
            }
        records.append(new_record)
    return records


def make_edge_case_updates(
    rng: random.Random, records: list[dict], n: int
) -> list[dict]:
    """Generate three batches of updates and inserts, including stale versions, ties and duplicate rows."""
    updates = []
    for i in range(n):
        existing = rng.choice(records[: len(records) // 8])
        new_record = _random_record(
            rng, existing["record_id"] + rng.choice([0, 0, 0, 1])
        )
        changes = {
            key: new_record[key]
            for key in ["record_id", *rng.sample(list(EDGE_CASE_VALUES), 5)]
        }
        delivered_at = START + datetime.timedelta(days=80 + 3 * i // n)
        updates.append(
            existing | changes | {"update_id": i, "delivered_at": delivered_at}
        )
    return updates + rng.sample(updates, n // 10)


def _random_record(rng: random.Random, record_id: int) -> dict:
    def random_timestamp_str() -> str:
        instant = START + datetime.timedelta(minutes=30 * rng.randrange(70 * 48))
        return rng.choice(
            [
                f"{instant:%F %T}+00",
                f"{instant:%FT%T}.0Z",
                f"{instant.astimezone(INDIA)}",
            ]
        )

    cell = min(rng.randrange(60), rng.randrange(80))
    centroid = in_cell(cell % 8 * (1 + cell // 30), cell // 8 * 2)
    valid_record = record(
        record_id,
        **{
            axis: degrees + rng.uniform(-6e-4, 6e-4)
            for axis, degrees in centroid.items()
        },
        created_datetime=random_timestamp_str(),
        modified_datetime=random_timestamp_str(),
        vehicle_number=rng.choice(
            ["STAND-IN", f"FLEET-{rng.randrange(90)}", f"PLATE-{record_id}"]
        ),
        vehicle_type=rng.choice(list(VEHICLE_FOOTPRINTS)),
        violation_type=str(
            rng.sample(
                [*OFFENCE_SEVERITIES, "DEFECTIVE NUMBER PLATE"], rng.choice([1, 1, 2])
            )
        ),
        police_station=rng.choice(["Mill Lane", "Fish Market"]),
        location=f"{rng.randrange(2)} Street {cell}, Old Ward, Sample City",
    )
    return valid_record | {
        key: rng.choice(values)
        for key, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.06
    }


def _make_road_map(rng: random.Random) -> tuple[list, list]:
    points = (in_cell(rng.uniform(-9, 24), rng.uniform(-9, 24)) for _ in range(150))
    nodes = [(7 * i - 50, *point.values()) for i, point in enumerate(points)]
    nodes += [(2000 + i, *nodes[i][1:]) for i in range(10)]
    ids = [node[0] for node in nodes] + [9998, 9999]
    lengths = [None, math.nan, -1.0, 0.0, *(rng.uniform(5, 900) for _ in range(40))]
    edges = [
        (rng.choice(ids), rng.choice(ids), rng.choice(lengths)) for _ in range(330)
    ]
    return nodes, edges + edges[:20]


def _make_patrol_visits(rng: random.Random) -> list[tuple]:
    """Generate visits that start and end on record timestamps, overlap, are inverted, span years or contain nulls."""
    cells = [
        f"{9600 + row}_{55900 + column}"
        for row in range(0, 8, 2)
        for column in (0, 2, 4)
    ]
    cells += [None, "9601_55900 ", "the mill"]
    first_days = {cell: rng.choice([-5, 27, 28, 30, 35, 41, 42]) for cell in cells}
    visits = []
    for i in range(400):
        cell = rng.choice(list(first_days))
        arrival = START + datetime.timedelta(
            days=first_days[cell], minutes=30 * rng.randrange(500)
        )
        departure = arrival + datetime.timedelta(
            minutes=rng.choice([-30, 0, 0.01, 7, 30, 90, 3000])
        )
        visits.append(
            (
                i,
                cell,
                "UNIT-1",
                *(None if rng.random() < 0.03 else ts for ts in (arrival, departure)),
            )
        )
    long_visit = (
        400,
        "9603_55900",
        None,
        START - datetime.timedelta(days=900),
        START + datetime.timedelta(days=9000),
    )
    return [*visits, *visits[:9], long_visit]


def _make_export_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    def to_csv_line(fields: dict) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        )
        writer.writerow(
            str(fields.get(name)).replace("\n", " ") for name in EXPORT_FIELDS
        )
        return buffer.getvalue()

    lines = []
    for i, file_name in enumerate(["a.csv", "_b c+d%20=é.csv", "007"]):
        complete = [to_csv_line(fields) for fields in records[i::3]]
        truncated = [line[: rng.randrange(len(line))] for line in complete[:9]]
        file_lines = [
            HEADER,
            *complete,
            "",
            " ",
            HEADER,
            complete[0],
            f"{complete[1]},extra",
            f"x{complete[2]}",
            *truncated,
        ]
        lines += [
            (file_name, line_no, text) for line_no, text in enumerate(file_lines, 1)
        ]
    rng.shuffle(lines)
    return [
        (line_id, *line)
        for line_id, line in enumerate([*lines, ("only_header.csv", 1, HEADER)])
    ]
