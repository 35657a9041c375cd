"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source is allocated a share of the budget proportional to its weight. A source that would exceed the epoch limit
is capped and its excess is redistributed to the others, until all shares are feasible. Sources are never collected to
the driver, so there can be any number of them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import column, constant_array
from tablemill.llm.texts import WORD_PATTERN
from tablemill.operators.joins import join_skewed
from tablemill.operators.ordering import add_row_numbers
from tablemill.scratch import written
from tablemill.session import get_shuffle_partitions
from tablemill.sources.tables import table_from_rows

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a ``weight`` column to a DataFrame with one row per ``source``."""


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = table_from_rows(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": default})

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [F.col("source").asc_nulls_last()], "turn", start=0
        )
        weight_index = (F.col("turn") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(constant_array(weights, "double"), weight_index)
        ).drop("turn")

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    max_epochs: float = 3,
    budget_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for each document.

    Sizes are in words, and the budget is ``budget_share`` times the corpus size. Each document gets one copy per full
    epoch of its source. For the final partial epoch, documents are sampled in an order determined by ``seed`` while the
    total stays below the target, followed by the remaining document that best fills the gap. A source therefore misses
    its target by at most half a document, and usually by far less. If all weighted sources are capped, the remaining
    budget is unused.

    A null source is treated as a separate source. A null or empty text has size 0 and is sampled like any other; a
    source with no words gets no copies. Duplicate rows and rows with a duplicate or null id are counted individually,
    and their text determines their sampling order. A very long text is counted in full and is never partially sampled.
    Other columns are ignored, and empty input returns an empty plan.
    """
    doc_sizes = written(docs.select("doc_id", _source(), _size(), _draw(seed)))
    sampled = _with_copy_counts(
        doc_sizes,
        _compute_quotas(doc_sizes, weighting, max_epochs, budget_share),
        F.col("size"),
    )
    return sampled.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        F.expr("copies * size AS taken"),
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    max_epochs: float = 3,
    budget_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, repeated as many times as ``plan_mixture`` specifies.

    Ties between rows with the same source, id and text are broken by the other columns, never by input order.
    """
    quotas = _compute_quotas(
        written(docs.select(_source(), _size(), _draw(seed))),
        weighting,
        max_epochs,
        budget_share,
    )
    keyed_docs = docs.select(
        _source(), _draw(seed), F.struct(*map(column, docs.columns)).alias("document")
    )
    sampled = _with_copy_counts(keyed_docs, quotas, F.to_json("document"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return sampled.select("document", repeats).select("document.*")


def allocate_targets(
    sources: DataFrame, max_epochs: float, budget_share: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of sources with ``source_size`` and ``weight``.

    Each iteration runs one aggregation. The water level never decreases, so the set of capped sources only grows.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    is_capped = F.lit(False)
    capped_count = -1
    level = 0.0
    while True:
        stats = sources.agg(
            F.count_if(is_capped).alias("clamped"),
            (
                F.sum("source_size") * float(budget_share)
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("budget"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
            F.count_if(weight.isNull() | ~weight.between(0, 1e300)).alias("invalid"),
        ).first()
        if stats.invalid:
            raise ValueError("Every source needs a finite weight of 0 or more")
        if stats.clamped == capped_count or not stats.weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        capped_count = stats.clamped
        level = max(level, stats.budget / stats.weight)
        is_capped = weight * level > cap


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _size() -> Column:
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    return F.coalesce(word_count, F.lit(0)).cast("long").alias("size")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.col("text").cast("string")).alias("draw")


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add ``origin``, a null-safe join key that wraps the source in a struct."""
    return df.withColumn("origin", F.struct("source"))


def _compute_quotas(
    doc_sizes: DataFrame, weighting: Weighting, max_epochs: float, budget_share: float
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and which of its documents get an extra copy.

    An extra copy goes to documents whose ``draw`` hash is below the cutoff ``stop``, to ``ties`` documents at the
    cutoff, and to the document that best fills the remaining gap (``closer``). Documents are bucketed into slices by
    the leading bits of the hash. Cumulative slice sizes identify the slice where the partial epoch ends, so only that
    slice has to be sorted.
    """
    if max_epochs <= 0 or budget_share < 0:
        raise ValueError(
            "max_epochs must be positive and budget_share must not be negative"
        )
    slice_bits = (4 * get_shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    sliced = _with_source_key(doc_sizes).select(
        "origin", "size", "draw", F.shiftright("draw", 64 - slice_bits).alias("slice")
    )

    slice_sizes = written(
        sliced.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources = slice_sizes.groupBy(F.col("origin.source").alias("source")).agg(
        F.sum("slice_size").alias("source_size")
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.least(F.col("target") - epochs * F.col("source_size"), "source_size")
    targets = _with_source_key(
        allocate_targets(written(weighting(sources)), max_epochs, budget_share)
    )
    running_totals = slice_sizes.withColumn(
        "reached",
        F.sum("slice_size").over(Window.partitionBy("origin").orderBy("slice")),
    )
    quota_cols = "origin", "source_size", "target", "epochs"
    cutoff_slices = (
        running_totals.join(
            targets.withColumns({"epochs": epochs, "rest": remainder}), "origin"
        )
        .filter("reached >= rest")
        .groupBy(*quota_cols, "rest")
        .agg(
            F.min("slice").alias("slice"),
            F.min(F.col("reached") - F.col("slice_size")).alias("earlier"),
        )
    )

    # Duplicate rows have the same hash. Pre-aggregate them so that no task has to sort a large number of them.
    grouped = join_skewed(sliced, written(cutoff_slices), ["origin", "slice"]).groupBy(
        *quota_cols, "rest", "earlier", "draw", "size"
    )
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_words = F.col("size") * F.col("count")
    shortfall = F.col("missing")
    ties = F.greatest(F.ceil(F.try_divide(shortfall, "size")) - 1, F.lit(0))
    cutoff = F.struct(
        F.col("draw").alias("stop"),
        ties.alias("ties"),
        (shortfall - ties * F.col("size")).alias("gap"),
    )
    cutoffs = written(
        grouped.count()
        .withColumn(
            "missing",
            F.col("rest")
            - F.col("earlier")
            - F.zeroifnull(F.sum(group_words).over(preceding_rows)),
        )
        .filter(group_words >= shortfall)
        .groupBy(*quota_cols)
        .agg(F.min(cutoff).alias("first"))
        .select(*quota_cols, "first.*")
    )
    abs_error = F.abs(F.col("gap") - F.col("size"))
    candidates = join_skewed(sliced, cutoffs, "origin").filter(
        (F.col("draw") >= F.col("stop")) & (abs_error < F.col("gap"))
    )
    best_fits = candidates.groupBy("origin").agg(
        F.min_by("draw", F.struct(abs_error, "draw")).alias("closer")
    )
    return written(cutoffs.join(best_fits, "origin", "left"))


def _with_copy_counts(
    df: DataFrame, quotas: DataFrame, tiebreaker: Column
) -> DataFrame:
    """Join the ``quotas`` to ``df`` and add the number of ``copies`` of each row."""
    draw = F.col("draw")
    joined = join_skewed(_with_source_key(df), quotas, "origin")
    tie_quota = F.when(draw == F.col("stop"), F.col("ties")).otherwise(
        0
    ) + draw.eqNullSafe(F.col("closer")).cast("long")
    tie_rank = F.row_number().over(
        Window.partitionBy("origin", "draw").orderBy(tiebreaker)
    )
    unranked = joined.filter(tie_quota == 0).withColumn("again", draw < F.col("stop"))
    ranked = joined.filter(tie_quota > 0).withColumn("again", tie_rank <= tie_quota)
    return unranked.union(ranked).withColumn(
        "copies", F.col("epochs") + F.col("again").cast("long")
    )
