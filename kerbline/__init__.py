"""Kerbline turns geotagged parking-violation records into enforcement priorities using Spark."""

from kerbline.settings import (
    Box,
    ForestShape,
    Grid,
    PatrolRules,
    RankingRules,
    Settings,
    Weights,
)

__all__ = [
    "Box",
    "ForestShape",
    "Grid",
    "PatrolRules",
    "RankingRules",
    "Settings",
    "Weights",
]
