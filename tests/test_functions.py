import datetime
import json
import random
from fractions import Fraction

from pyspark.sql import functions as F

from kerbline.functions import clock, geo, impact, rounding, text
from kerbline.functions.labels import parse_labels
from kerbline.settings import Grid, Weights
from tests.support import make_df


def evaluate(spark, expression, rows, schema="text string") -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in make_df(spark, rows, schema).select(expression).collect()
    ]


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    inputs = [
        "2026-01-08 04:38:22+00",
        "2026-01-08T04:38:22Z",
        "2026-01-08 04:38:22",
        "2026-01-08 04:38:22.000000",
        "2026-01-08 10:08:22+05:30",
        "2026-01-07T20:38:22.0-08",
    ]
    expected = (
        datetime.datetime(2026, 1, 8, 4, 38, 22, tzinfo=datetime.UTC).timestamp() * 1e6
    )
    assert set(
        evaluate(spark, F.unix_micros(clock.parse_timestamp("text")), inputs)
    ) == {expected}


def test_unsupported_and_invalid_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "now",
        "2026-01-08",
        "2026-01-08 04:38",
        "2026-1-8 04:38:22",
        "2026-01-08 04:38:22 ",
        "2026-01-08 04:38:22\n",
        "2026-01-08 04:38:22.1234567",
        "2026-01-08 04:38:22+0530",
        "2026-01-08 04:38:22+05:61",
        "2026-02-29 04:38:22",
        "2026-01-08 24:00:00",
        "2026-01-08 04:38:60",
        "0000-00-00 00:00:00+00",
        "0000-01-01 00:00:00+00",
    ]
    assert set(evaluate(spark, clock.parse_timestamp("text"), inputs)) == {None}


def test_traffic_weight_and_day_part_use_separate_hour_boundaries(spark):
    weights = evaluate(
        spark, impact.traffic_weight("hour", Weights()), range(24), "hour int"
    )
    assert weights == [0.6] * 7 + [2.5] * 4 + [1.8] * 6 + [2.5] * 3 + [1.2] * 3 + [0.6]
    day_parts = evaluate(spark, clock.day_part("hour"), range(24), "hour int")
    assert [day_parts.count(part) for part in dict.fromkeys(day_parts)] == [
        6,
        4,
        6,
        4,
        4,
    ]


def test_parse_labels_accepts_single_and_double_quotes(spark):
    cases = {
        '["A","B","A"]': ["A", "B", "A"],
        "['A', \"B's\"]": ["A", "B's"],
        ' [ " a " ,\t\'x, [y] "z"\' ]\n': [" a ", 'x, [y] "z"'],
        '"ALONE"': ["ALONE"],
        '[""]': [""],
        r"""['it\'s', "É\n\\", "\""]""": ["it's", "É\n\\", '"'],
        r"""["\q\\q", 'É\u12 \ ']""": [r"\q\q", r"É\u12 \ "],
    }
    assert evaluate(spark, parse_labels("text"), cases) == list(cases.values())


def test_parse_labels_returns_empty_list_for_empty_or_malformed_input(spark):
    inputs = [
        None,
        "",
        "[]",
        "A",
        "[A]",
        '["A',
        '["A"',
        '["A",]',
        '["A" "B"]',
        '["A",1]',
        '["A",null]',
        '[["A"]]',
    ]
    inputs += ['"A","B"', '["A"] x', "[\"A']", r'["A\"]', '("A",)']
    assert evaluate(spark, parse_labels("text"), inputs) == [[]] * len(inputs)


def test_labels_round_trip_through_json_at_any_length(spark):
    rng = random.Random(1)
    alphabet = "ab ,[]'\"\\\n\té📍"
    label_lists = [
        ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3)]
        for _ in range(300)
    ]
    label_lists += [["LABEL"] * 20_000, ["x" * 200_000], ["\\" * 50_000]]
    inputs = [
        json.dumps(labels, ensure_ascii=i % 2 == 0)
        for i, labels in enumerate(label_lists)
    ]
    assert evaluate(spark, parse_labels("text"), inputs) == label_lists


def test_ratios_round_exact_halves_correctly(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 20_000)
        for numerator in range(min(denominator, 1700) + 1)
    ]
    pairs.append((8345 * 10**13, 10**18))
    rounded = evaluate(
        spark,
        rounding.rounded_percent("a", "b"),
        [*pairs, (0, 0), (None, None)],
        "a long, b long",
    )
    assert rounded == [
        float(round(Fraction(100 * numerator, denominator), 2))
        for numerator, denominator in pairs
    ] + [0, 0]
    assert evaluate(
        spark, rounding.divide_half_up("a", 100), [0, 49, 50, 250, 5050], "a long"
    ) == [0, 0, 1, 3, 51]


def test_grid_cells_truncate_toward_zero_and_contain_their_centroid(spark):
    points = [(12.9642, 77.5768), (-0.001, 0.001), (-0.002, 0.002)]
    cell_ids = evaluate(
        spark,
        geo.cell_id(*geo.grid_cell("y", "x", Grid())),
        points,
        "y double, x double",
    )
    assert cell_ids == ["9593_55935", "0_0", "-1_1"]
    centroid = F.array(*geo.cell_centroid("y", "x", Grid()))
    assert evaluate(spark, centroid, [(9593, 55935)], "y long, x long") == [
        [12.96418918918919, 77.5768019209152]
    ]


def test_haversine_distance_truncates_to_whole_metres(spark):
    legs = [
        (12.96418918918919, 77.5768019209152, 13.184459459459461, 77.67943233169454),
        (5, 5, 5, 5),
        (0, 0, 0, 180),
    ]
    distances_m = evaluate(
        spark,
        geo.truncated_haversine_m(*"abcd"),
        legs,
        "a double, b double, c double, d double",
    )
    assert distances_m == [26_897, 0, 20_015_086]


def test_addresses_are_shortened_by_parts_or_code_points(spark):
    addresses = ["a, b, c", "a,b", "📍📍📍", None]
    assert evaluate(spark, text.shorten_address("text", parts=2), addresses) == [
        "a, b",
        "a,b",
        "📍📍📍",
        None,
    ]
    assert evaluate(spark, text.shorten_address("text", chars=2), addresses) == [
        "a,",
        "a,",
        "📍📍",
        None,
    ]
