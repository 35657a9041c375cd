"""Vectorized UDFs for custom numeric logic that native Spark expressions do not support."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_numpy_udf(number: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a NumPy function to a column, one Arrow batch of doubles at a time.

    Nulls are never passed to ``func``. Null inputs and NaN or infinite results return null. Wrap
    scalar functions in ``numpy.vectorize``.
    """

    @F.arrow_udf("double")
    def map_batch(values: pa.Array) -> pa.Array:
        valid_mask = values.is_valid().to_numpy(zero_copy_only=False)
        results = np.full(len(values), np.nan)
        if valid_mask.any():
            with np.errstate(all="ignore"):
                results[valid_mask] = func(
                    values.to_numpy(zero_copy_only=False)[valid_mask]
                )
        return pa.array(results, mask=~np.isfinite(results))

    return map_batch(number.cast("double"))
