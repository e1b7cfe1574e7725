"""Hierarchical, probabilistic demand forecasting on Spark."""

import sys

from pyspark import cloudpickle

from shelfcast.errors import CheckError, InputError
from shelfcast.settings import (
    BoostingSettings,
    NetworkSettings,
    ScenarioSettings,
    Settings,
    ShardSettings,
    StreamSettings,
)

# Pickle this package by value so that executors need only NumPy, pandas and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BoostingSettings",
    "CheckError",
    "InputError",
    "NetworkSettings",
    "ScenarioSettings",
    "Settings",
    "ShardSettings",
    "StreamSettings",
]
