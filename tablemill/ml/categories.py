"""Index encoding for categorical string columns.

Spark's ``StringIndexer`` collects all distinct values and broadcasts them to every task. This module does that only
for columns measured to have low cardinality. For all other columns, the vocabulary stays in a table that is joined
to the input, so cardinality is unbounded. Strings are ordered by code point.
"""

from collections.abc import Sequence
from operator import itemgetter

from pyspark.ml import Estimator
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, constant_array
from tablemill.ml.stage import FittedStage
from tablemill.operators.joins import join_skewed
from tablemill.operators.sliced_window import SlicedWindow
from tablemill.scratch import checkpoint_to_scratch, written

_FEW_VALUES, _FEW_BYTES = 128, 65_536


def compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's most frequent non-null value (the smallest on a tie), or None if it has none."""
    return dict.fromkeys(names) | dict(
        _value_counts(df, names).groupBy("feature").agg(_mode_expr()).collect()
    )


class CategoryIndexer(Estimator):
    """Estimator that assigns zero-based indices to each column's values, by code point or by descending frequency."""

    def __init__(self, names: Sequence[str], commonest_first: bool = False):
        super().__init__()
        self.names = list(names)
        self.commonest_first = commonest_first

    def _fit(self, dataset: DataFrame) -> "CategoryIndexModel":
        counts_df = checkpoint_to_scratch(_value_counts(dataset, self.names))
        agg_exprs = (
            F.count("*").alias("size"),
            F.sum(F.octet_length("value")).alias("bytes"),
            _mode_expr(),
        )
        column_stats = counts_df.groupBy("feature").agg(*agg_exprs).collect()
        large_vocab_cols = [
            row.feature
            for row in column_stats
            if row.size > _FEW_VALUES or row.bytes > _FEW_BYTES
        ]
        sort_cols = ["rarity", "value"] if self.commonest_first else ["value"]

        inline_vocabs = {
            name: [] for name in self.names if name not in large_vocab_cols
        }
        for row in sorted(
            counts_df.filter(F.col("feature").isin(*inline_vocabs)).collect(),
            key=itemgetter(*sort_cols),
        ):
            inline_vocabs[row.feature].append(row.value)
        model = CategoryIndexModel(
            sizes=dict.fromkeys(self.names, 0)
            | {row.feature: row.size for row in column_stats},
            commonest={row.feature: row.commonest for row in column_stats},
            listed=inline_vocabs,
        )
        if large_vocab_cols:
            values_df = counts_df.filter(F.col("feature").isin(large_vocab_cols))
            ranked_df = SlicedWindow.fit(values_df, ["feature"], sort_cols).running(
                values_df, sums={"rank": F.lit(1)}
            )
            model.vocabulary = written(ranked_df.select("feature", "value", "rank"))
        return model


class CategoryIndexModel(FittedStage):
    """Adds ``<name>_index`` columns. Nulls are imputed with the mode, and all unseen values share one extra index."""

    vocabulary: DataFrame | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = dataset
        for name, size in self["sizes"].items():
            # Spark ML reads the number of categories from this metadata instead of scanning for it.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            index = (
                F.when(F.col("_rank") > 0, F.col("_rank") - 1)
                .otherwise(size)
                .cast("double")
            )
            index_col = index.alias(f"{name}_index", metadata=metadata)
            indexed_df = self._with_rank(indexed_df, name).select(
                *map(column, indexed_df.columns), index_col
            )
        return indexed_df

    def _with_rank(self, df: DataFrame, name: str) -> DataFrame:
        value = F.coalesce(
            column(name).cast("string"), F.lit(self["commonest"].get(name))
        )
        if name in self["listed"]:
            return df.withColumn(
                "_rank",
                F.array_position(constant_array(self["listed"][name], "string"), value),
            )
        lookup_df = self.vocabulary.filter(F.col("feature") == name).selectExpr(
            "value AS _value", "rank AS _rank"
        )
        return join_skewed(df.withColumn("_value", value), lookup_df, "_value", "left")

    def write(self) -> DefaultParamsWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.vocabulary is not None:
            self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexModel:
        model = super().load(path)
        if model["sizes"].keys() != model["listed"].keys():
            model.vocabulary = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return model


def _value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of each ``feature``, with the negated count as ``rarity``."""
    pairs = [
        F.struct(
            F.lit(name).alias("feature"), column(name).cast("string").alias("value")
        )
        for name in names
    ]
    unpivoted_df = df.select(F.inline(F.array(pairs))).filter(
        F.col("value").isNotNull()
    )
    return unpivoted_df.groupBy("feature", "value").agg((-F.count("*")).alias("rarity"))


def _mode_expr() -> Column:
    return F.min(F.struct("rarity", "value"))["value"].alias("commonest")
