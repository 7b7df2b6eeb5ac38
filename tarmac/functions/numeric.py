"""Rounding, division, binning and labelling helpers for reports."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching common dataframe libraries.

    Spark's ``bround`` rounds the decimal representation of a double instead, which differs in the last digit
    for some values. Adding zero normalises -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return or_zero(ratio(numerator, denominator))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    return ratio(100.0 * part, total)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def isin_integers(sql_expr: str, values: Sequence[int]) -> Column:
    """Build an ``IN`` predicate for a long list in one JVM call, where ``isin`` needs several per value."""
    return (
        F.expr(f"{sql_expr} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if it is out of range."""
    bins = zip(pairwise(edges), labels, strict=True)
    return F.coalesce(
        *[F.when((value > low) & (value <= high), label) for (low, high), label in bins]
    )


def map_labels(code: Column, labels: Mapping, fallback: Column | None = None) -> Column:
    """Look up the code in a small literal map. Unmapped codes return ``fallback``, or null by default."""
    map_args = [F.lit(item) for pair in labels.items() for item in pair]
    label = F.try_element_at(F.create_map(*map_args), code) if map_args else F.lit(None)
    return label if fallback is None else F.coalesce(label, fallback)


def arg_max(values: Column) -> Column:
    """Return the zero-based index of an array's largest element. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
