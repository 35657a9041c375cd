"""Explode rows into integer ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.session import get_shuffle_partitions


def explode_range(
    df: DataFrame, stop: Column, name: str, chunk: int = 65_536
) -> DataFrame:
    """Repeat each row once per integer in ``[0, stop)``, storing the integer in the column ``name``.

    Short ranges are exploded without a shuffle. Ranges longer than ``chunk`` are split into chunks and
    repartitioned first, so a very large range does not build a huge array or run in a single task.
    """
    short_ranges = df.filter((stop > 0) & (stop <= chunk)).withColumn(
        name, F.explode(F.sequence(F.lit(0), stop - 1))
    )
    chunk_start = F.col("_first")
    long_ranges = (
        df.filter(stop > chunk)
        .withColumn("_first", F.explode(F.sequence(F.lit(0), stop - 1, F.lit(chunk))))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            name,
            F.explode(
                F.sequence(
                    chunk_start,
                    chunk_start + (F.least(stop - chunk_start, F.lit(chunk)) - 1),
                )
            ),
        )
    )
    return short_ranges.unionByName(long_ranges.drop("_first"))
