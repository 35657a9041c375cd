"""Range predicates and rule-based or lookup-based labeling."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_range(value: Column, low: Any, high: Any) -> Column:
    """Check whether ``low <= value < high``. Unlike Spark's ``between``, the upper bound is exclusive."""
    return (value >= low) & (value < high)


def out_of_range(value: Column, low: Any, high: Any) -> Column:
    """Check whether ``value < low`` or ``value >= high``."""
    return (value < low) | (value >= high)


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``default`` if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()), F.lit(default)
    )


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules in order, or null if none match."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in rules.items())
        ),
        F.lit(""),
    )


def recode(
    value: Column, codes: Sequence[Any], labels: Sequence[Any], default: Any = None
) -> Column:
    """Map each of ``codes`` to the label at the same index. Unmatched values and nulls return ``default``."""
    if len(codes) != len(labels):
        raise ValueError(f"The lookup has {len(codes)} codes but {len(labels)} labels")
    if len(set(codes)) != len(codes):
        raise ValueError("The lookup holds a code twice")
    matches = (F.when(value == code, label) for code, label in zip(codes, labels))
    return F.coalesce(*matches, F.lit(default))
