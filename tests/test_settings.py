import json

import pytest

from kerbline.plans.catalog import JOBS
from kerbline.settings import DEFAULT_SETTINGS, Grid, RankingRules, Settings, Weights
from tests.cities import write_city
from tests.support import make_hotspot_records


def test_nested_overrides_preserve_other_defaults():
    changes = {"grid": {"latitude": 18.5}, "ranking": {"tier_cuts": [0.2, 0.4, 0.8]}}
    changes["weights"] = {"traffic_from_hour": {"0": 1.0, "12": 2.0}}
    assert DEFAULT_SETTINGS.changed(changes) == Settings(
        grid=Grid(latitude=18.5),
        ranking=RankingRules(tier_cuts=(0.2, 0.4, 0.8)),
        weights=Weights(traffic_from_hour={0: 1.0, 12: 2.0}),
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"city": {"south": 14}},
        {"grid": {"cell_size_m": 0}},
        {"grid": {"lat_step": 1}},
        {"weights": {"traffic_from_hour": {"7": 2.5}}},
        {"patrol": {"max_stops": 40}},
        {"patrol": {"vehicles": 9}},
    ],
)
def test_invalid_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        DEFAULT_SETTINGS.changed(changes)


def test_jobs_use_city_specific_settings_file(spark, tmp_path):
    city = write_city(
        tmp_path, violations=make_hotspot_records(0, 4, latitude=51.5, longitude=7.4)
    )
    changes = {
        "city": {"south": 51.3, "north": 51.7, "west": 7.2, "east": 7.6},
        "grid": {"cell_size_m": 50, "latitude": 51.5},
        "time_zone": "Europe/Berlin",
        "ranking": {"min_violations": 4},
    }
    (tmp_path / "settings.json").write_text(json.dumps(changes))
    assert JOBS["clean_violations"](spark, city).first().hour == 9
    for job in ("zone_metrics", "top_priority_zones"):
        (zone,) = JOBS[job](spark, city).collect()
        assert (zone.centroid_lat, zone.centroid_lon) == pytest.approx(
            (51.5, 7.4), abs=4e-4
        )
    assert JOBS["density_chaining_check"](spark, city).first().n_records == 4
