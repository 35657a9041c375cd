"""Preprocessing stages that convert raw columns into feature vectors."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tablemill.functions.columns import column
from tablemill.functions.numeric import finite_or_null
from tablemill.ml.categories import CategoryIndexer, compute_modes
from tablemill.ml.stage import FittedStage
from tablemill.operators.cleaning import fill_with_zero
from tablemill.operators.date_columns import (
    find_date_column_names,
    build_date_part_columns,
)
from tablemill.operators.medians import approximate_medians, exact_medians


def impute(df: DataFrame, names: Sequence[str], exact: bool = True) -> DataFrame:
    """Impute missing values with the mode for string columns and the median for all other columns.

    Numeric columns are cast to double, and NaN and infinity are treated as missing. With ``exact=False``,
    medians are approximated in a single pass.
    """
    string_cols, numeric_cols = _split_columns_by_type(df, names)
    medians = (
        (exact_medians if exact else approximate_medians)(df, numeric_cols)
        if numeric_cols
        else {}
    )
    modes = compute_modes(df, string_cols) if string_cols else {}
    return df.withColumns(
        {name: _fill_with_median(name, median) for name, median in medians.items()}
        | {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in modes.items()
        }
    )


class DatePartsExtractor(FittedStage):
    """Adds year, month and day columns for each date column in ``names``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(build_date_part_columns(dataset, self["names"]))


class ZeroImputer(FittedStage):
    """Fills missing values in the ``names`` columns with 0, '0' or false, depending on the column type."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_with_zero(dataset, self["names"])


class Standardizer(Estimator):
    """Estimator that imputes numeric columns with the exact median and standardizes them to z-scores.

    Scaling uses the population standard deviation. ``default_median`` is the fallback for a column whose
    values are all missing.
    """

    def __init__(self, names: Sequence[str], default_median: float | None = None):
        super().__init__()
        self.names = list(names)
        self.default_median = default_median

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        raw_medians = exact_medians(dataset, self.names)
        medians = {
            name: self.default_median if median is None else median
            for name, median in raw_medians.items()
        }
        scales = dataset.agg(
            *(
                self._scale(_fill_with_median(name, medians[name]))
                for name in self.names
            )
        ).first()
        return StandardizerModel(
            columns={
                name: [medians[name], *scale] for name, scale in zip(self.names, scales)
            }
        )

    @staticmethod
    def _scale(value: Column) -> Column:
        # Detect constant columns with min == max, since floating-point error can give them a tiny nonzero stddev.
        is_constant = F.min(value) == F.max(value)
        mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
        return F.struct(mean, F.when(is_constant, 1.0).otherwise(F.stddev_pop(value)))


class StandardizerModel(FittedStage):
    """Adds a ``z_<name>`` z-score for each column, or null if the column had no values to fit on."""

    @property
    def learned_outputs(self) -> list[str]:
        """Names of the output columns that are never null."""
        return [
            f"z_{name}"
            for name, (median, _, _) in self["columns"].items()
            if median is not None
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                f"z_{name}": (_fill_with_median(name, median) - F.lit(mean))
                / F.lit(stddev or 1.0)
                for name, (median, mean, stddev) in self["columns"].items()
            }
        )


class TypeBasedPreprocessor(Estimator):
    """Estimator that builds ``features`` from raw columns, preprocessing each according to its data type.

    Dates are expanded into year, month and day. Date parts and numeric columns are imputed and standardized, and
    come first in the vector. One-hot encoded string columns follow, with unseen categories encoded as all zeros.
    String columns are treated as dates if listed in ``date_columns``, which defaults to those with 'date' in their
    name. A numeric column whose values are all missing is excluded unless ``default_median`` is set.
    """

    def __init__(
        self,
        names: Sequence[str],
        date_columns: Sequence[str] | None = None,
        default_median: float | None = None,
    ):
        super().__init__()
        self.names = list(names)
        self.date_columns = date_columns
        self.default_median = default_median

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        date_cols = self._dates_in(dataset)
        string_cols, numeric_cols = _split_columns_by_type(
            dataset, [name for name in self.names if name not in date_cols]
        )
        date_parts = build_date_part_columns(dataset, date_cols)
        numeric_cols += date_parts
        stages: list[Transformer] = (
            [DatePartsExtractor(names=date_cols)] if date_cols else []
        )
        feature_cols = []
        if numeric_cols:
            standardizer = Standardizer(numeric_cols, self.default_median).fit(
                dataset.withColumns(date_parts)
            )
            stages.append(standardizer)
            feature_cols += standardizer.learned_outputs
        if string_cols:
            indexer = CategoryIndexer(string_cols).fit(dataset)
            stages.append(indexer)
            if indexed_cols := [name for name in string_cols if indexer["sizes"][name]]:
                # OneHotEncoder drops the last index, which is reserved for unseen categories.
                one_hot_cols = [f"{name}_indicators" for name in indexed_cols]
                encoder = OneHotEncoder(
                    inputCols=[f"{name}_index" for name in indexed_cols],
                    outputCols=one_hot_cols,
                )
                stages.append(encoder.fit(indexer.transform(dataset)))
                feature_cols += one_hot_cols
        return PipelineModel(
            [*stages, VectorAssembler(inputCols=feature_cols, outputCol="features")]
        )

    def _dates_in(self, dataset: DataFrame) -> list[str]:
        string_cols, _ = _split_columns_by_type(dataset, self.names)
        declared_cols = (
            find_date_column_names(string_cols)
            if self.date_columns is None
            else self.date_columns
        )
        date_types = (DateType, TimestampType, TimestampNTZType)
        date_typed_cols = [
            field.name
            for field in dataset.schema
            if isinstance(field.dataType, date_types)
        ]
        return [
            name
            for name in self.names
            if name in declared_cols or name in date_typed_cols
        ]


class UnitVarianceScaler(Estimator):
    """Estimator that builds ``features`` and unit-variance ``scaled_features`` from columns with no missing values.

    Strings are indexed by descending frequency and booleans are encoded as 0 and 1. Scaling divides by the sample
    standard deviation without centering, and maps constant columns to 0.
    """

    def __init__(self, names: Sequence[str]):
        super().__init__()
        self.names = list(names)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        string_cols, _ = _split_columns_by_type(dataset, self.names)
        stages: list[Transformer] = (
            [CategoryIndexer(string_cols, commonest_first=True).fit(dataset)]
            if string_cols
            else []
        )
        input_cols = [
            f"{name}_index" if name in string_cols else name for name in self.names
        ]
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
        scaler = StandardScaler(
            inputCol="features",
            outputCol="scaled_features",
            withStd=True,
            withMean=False,
        )
        if dataset.isEmpty():
            # StandardScaler cannot fit an empty DataFrame. One dummy row gives the equivalent stddevs of 0.
            assembled_df = dataset.sparkSession.createDataFrame(
                [(Vectors.zeros(len(input_cols)),)], ["features"]
            )
        else:
            assembled_df = PipelineModel(stages).transform(dataset)
        return PipelineModel([*stages, scaler.fit(assembled_df)])


def _split_columns_by_type(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[str], list[str]]:
    string_cols = [
        name for name in names if isinstance(df.schema[name].dataType, StringType)
    ]
    return string_cols, [name for name in names if name not in string_cols]


def _fill_with_median(name: str, median: float | None) -> Column:
    return F.coalesce(finite_or_null(column(name).cast("double")), F.lit(median))
