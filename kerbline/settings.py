"""Configurable job settings and their defaults."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace

from pyspark.sql import DataFrame

from kerbline import default_weights

TIERS = ("Critical", "High", "Medium", "Low")

# Degrees-to-metres factor used only for the grid. It affects cell ids but not distance calculations.
GRID_METRES_PER_DEGREE = 111_000

RISK_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
    "lag_1h_cis",
    "lag_24h_cis",
    "is_monsoon",
    "police_station_enc",
    "vehicle_type_enc",
    "cluster_id_enc",
)

# Patrol planning uses exhaustive search, which is fast within these limits.
MAX_PATROL_STOPS = 14
MAX_PATROL_ASSIGNMENTS = 2_000_000


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self):
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError(f"bounds are in the wrong order: {self}")


@dataclass(frozen=True)
class Grid:
    """A fixed grid whose cells are `cell_size_m` metres square at the reference latitude."""

    cell_size_m: float = 150
    latitude: float = 13.0

    def __post_init__(self):
        if self.cell_size_m <= 0:
            raise ValueError("cell_size_m must be positive")

    @property
    def lat_step(self) -> float:
        return self.cell_size_m / GRID_METRES_PER_DEGREE

    @property
    def lon_step(self) -> float:
        return self.cell_size_m / (
            GRID_METRES_PER_DEGREE * math.cos(math.radians(self.latitude))
        )

    def cells_in(self, box: Box) -> int:
        """Return an upper bound on the number of cells that intersect `box`, regardless of record count."""
        rows = math.ceil((box.north - box.south) / self.lat_step) + 1
        columns = math.ceil((box.east - box.west) / self.lon_step) + 1
        return rows * columns


@dataclass(frozen=True)
class Weights:
    """Lookups for the three weights whose product is a record's congestion impact score.

    Severity and footprint lookups too large for driver memory are passed as two DataFrames in `tables` instead.
    """

    severities: Mapping[str, int] = field(
        default_factory=default_weights.OFFENCE_SEVERITIES.copy
    )
    footprints: Mapping[str, float] = field(
        default_factory=default_weights.VEHICLE_FOOTPRINTS.copy
    )
    unlisted_footprint: float = default_weights.DEFAULT_FOOTPRINT
    traffic_from_hour: Mapping[int, float] = field(
        default_factory=default_weights.TRAFFIC_WEIGHT_BY_START_HOUR.copy
    )
    tables: tuple[DataFrame, DataFrame] | None = None

    def __post_init__(self):
        if 0 not in self.traffic_from_hour:
            raise ValueError("traffic_from_hour must give a weight from hour 0")


@dataclass(frozen=True)
class RankingRules:
    """Hotspot thresholds, ranking weights and tier cutoffs."""

    min_violations: int = 10
    min_active_days: int = 3
    volume_weight: float = 0.5
    persistence_weight: float = 0.3
    severity_weight: float = 0.2
    tier_cuts: tuple[float, float, float] = (0.10, 0.30, 0.60)

    @property
    def formula(self) -> str:
        return (
            f"{self.volume_weight} * volume_score + {self.persistence_weight} * persistence_score"
            f" + {self.severity_weight} * severity_score"
        )


@dataclass(frozen=True)
class ForestShape:
    """Hyperparameters and features of the random forest that predicts zone-hour risk."""

    n_trees: int = 50
    max_depth: int = 10
    min_leaf_rows: int = 20
    max_bins: int = 32
    seed: int = 42
    features: tuple[str, ...] = RISK_FEATURES

    def with_features(
        self, remove: Collection[str] = (), add: Collection[str] = ()
    ) -> ForestShape:
        """Return a copy with the given features removed and added."""
        return replace(
            self,
            features=(*(name for name in self.features if name not in remove), *add),
        )


@dataclass(frozen=True)
class PatrolRules:
    """Constraints on one area's patrol plan. Plan cost is total metres plus `span_cost` times the longest tour."""

    max_stops: int = 10
    min_stops: int = 5
    vehicles: int = 3
    max_tour_m: int = 100_000
    span_cost: int = 100

    def __post_init__(self):
        if self.vehicles < 1 or not 1 <= self.max_stops <= MAX_PATROL_STOPS:
            raise ValueError(
                f"a plan needs a vehicle and between 1 and {MAX_PATROL_STOPS} stops"
            )
        if self.vehicles ** (self.max_stops - 1) > MAX_PATROL_ASSIGNMENTS:
            raise ValueError(
                "too many vehicles and stops for one plan; plan smaller areas separately"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Hours and dates use `time_zone`, regardless of the Spark session time zone."""

    city: Box = Box(south=12.7, north=13.3, west=77.3, east=77.9)
    time_zone: str = "UTC"
    invalid_statuses: tuple[str, ...] = ("rejected", "duplicate")
    weights: Weights = field(default_factory=Weights)
    grid: Grid = Grid()
    ranking: RankingRules = RankingRules()
    forest: ForestShape = ForestShape()
    patrol: PatrolRules = PatrolRules()

    def changed(self, overrides: Mapping) -> Settings:
        """Return a copy with nested JSON-style overrides applied, such as `{"grid": {"cell_size_m": 300}}`."""
        return _apply_overrides(self, overrides)


def _apply_overrides(settings, overrides: Mapping):
    def resolve_value(name: str, override):
        if name not in {f.name for f in fields(settings)}:
            raise ValueError(f"{type(settings).__name__} has no setting {name!r}")
        current = getattr(settings, name)
        if is_dataclass(current):
            return _apply_overrides(current, override)
        if name == "traffic_from_hour":
            return {int(hour): weight for hour, weight in override.items()}
        return tuple(override) if isinstance(current, tuple) else override

    return replace(
        settings,
        **{name: resolve_value(name, override) for name, override in overrides.items()},
    )


DEFAULT_SETTINGS = Settings()
