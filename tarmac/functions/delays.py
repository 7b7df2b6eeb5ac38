"""Thresholds and expressions for classifying departure delays and severe weather."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numeric import indicator
from tarmac.functions.parsing import nan_to_null

# Inclusive lower bounds, in minutes, for a delayed departure and for the short, medium and long brackets.
DELAY_THRESHOLD = 15
BRACKET_EDGES = (15, 45, 120)
BRACKETS = range(len(BRACKET_EDGES) + 1)

# Lowest WMO weather code that indicates rain, snow or a storm.
SEVERE_WEATHER_CODE = 51


def is_delayed(dep_delay: Column, threshold: float = DELAY_THRESHOLD) -> Column:
    return indicator(dep_delay >= threshold)


def delay_minutes(dep_delay: Column) -> Column:
    """Return the delay with early departures clamped to 0. Nulls are preserved."""
    return F.when(dep_delay <= 0, 0.0).otherwise(dep_delay)


def delay_bracket(minutes: Column) -> Column:
    """Return the number of bracket edges the delay reaches, from 0 (on time) to 3 (long delay)."""
    return sum((minutes >= edge).cast("int") for edge in BRACKET_EDGES)


def is_severe_weather(code: Column, threshold: float = SEVERE_WEATHER_CODE) -> Column:
    return indicator(nan_to_null(code) >= threshold)
