"""Helpers for building column expressions from externally supplied names and values."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def constant_array(values: Sequence[int | float | str], element_type: str) -> Column:
    """Build a constant array from a single JSON literal. ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
