"""Exact Jaccard similarity self-join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of the shingles, two similar sets share a token in their prefixes. A pair is therefore
verified only if its prefixes overlap under every ordering (Rong et al., 2013).

Clustering near-duplicates does not require all pairs. Each set is first compared with the pivot (the most typical set)
of each of its prefix buckets. Then every candidate pair that still spans two components is verified, so the components
are exact. Pages generated from one template produce large buckets without being similar; for those buckets,
``bitmap_filter`` prunes pairs before they are shuffled or materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.bitmap_filter import NUM_PRECEDING_TOKENS, find_candidate_pairs
from tablemill.llm.components import connected_components, with_component
from tablemill.llm.selection import filter_documents
from tablemill.llm.shingle_sets import shingle_sets
from tablemill.llm.texts import text_bytes
from tablemill.llm.workers import in_small_batches
from tablemill.operators.joins import join_skewed
from tablemill.operators.ordering import add_row_numbers
from tablemill.scratch import written

# Buckets with at most this many postings are self-joined. Larger ones go through the bitmap filter.
_SMALL_BUCKET_THRESHOLD = 32
_BUCKET_COLUMNS = ["ordering", "token"]


class JaccardJoin:
    """Match documents whose sets of ``length``-word shingles have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text with fewer than ``length`` words is a
    single shingle. ``orders``, the number of global orderings, affects only how many pairs are verified.

    A null text or a text without words has an empty set and no matches. A row with a null id has no matches either.
    Rows with the same id are treated as one document with the union of their matches. Other columns are ignored, and
    empty input produces empty results. Very long texts are not truncated; building a set takes about 130 bytes of
    memory per word.
    """

    def __init__(
        self, docs: DataFrame, length: int = 5, percent: int = 80, orders: int = 3
    ):
        if length < 1 or not 0 < percent <= 100 or not 0 < orders < 32:
            raise ValueError(
                "length must be positive, percent between 1 and 100, and orders between 1 and 31"
            )
        self._percent, self._orders = percent, orders
        self._documents = shingle_sets(docs, length, percent, orders)
        set_attributes = (
            F.first(name).alias(name)
            for name in ("size", "oddness", "shared", "prefixes", "bitmap")
        )
        candidate_docs = self._documents.filter(F.size("shared") > 0)
        self._sets = written(
            candidate_docs.groupBy("identity").agg(
                F.min("doc_id").alias("class_id"), *set_attributes
            )
        )
        self._postings = self._find_postings()

    def members(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``class_id`` (the minimum id with an identical set)."""
        joined = self._documents.select("doc_id", "size", "identity").join(
            self._sets.select("identity", "class_id"), "identity", "left"
        )
        class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
        return joined.select(
            "doc_id", F.col("size").alias("n_shingles"), class_id.alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of classes as the ids ``one`` < ``other`` and their ``similarity``.

        The number of pairs is quadratic in the size of a near-duplicate cluster. ``components`` avoids listing them.
        """
        return self._verify(
            self._meetings(
                self._postings.withColumns(
                    {"part": F.col("id"), "outside": F.lit(True)}
                )
            )
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component)."""
        members = written(self.members())
        with_pivots = self._postings.select(
            "ordering", F.struct("id", "size", "rest").alias("one"), "pivot"
        )
        pivot_edges = self._verify(
            self._possible(with_pivots.withColumnRenamed("pivot", "other"))
        ).drop("similarity")
        initial_components = connected_components(
            pivot_edges.union(members.select("doc_id", "class_id"))
        )

        postings = with_component(
            self._postings.withColumn("main", F.col("pivot.id")),
            "main",
            initial_components,
            "main",
        )
        postings = written(
            with_component(postings.drop("pivot"), "id", initial_components, "part")
        )
        # If two postings are in different components, at least one is outside the component of their bucket's pivot.
        cross_edges = self._verify(
            self._meetings(
                postings.withColumn("outside", F.col("part") != F.col("main"))
            )
        )
        cross_edges = with_component(
            with_component(cross_edges, "one", initial_components, "one"),
            "other",
            initial_components,
            "other",
        )
        merged_components = connected_components(cross_edges.select("one", "other"))

        assignments = with_component(
            with_component(members, "doc_id", initial_components, "part"),
            "part",
            merged_components,
            "component_id",
        )
        return assignments.select("doc_id", "n_shingles", "component_id")

    def _find_postings(self) -> DataFrame:
        """Return the prefix postings that could start an overlap with another set, with each bucket's pivot and size."""
        postings = self._sets.select(
            F.col("class_id").alias("id"), "size", "oddness", F.inline("prefixes")
        )
        buckets = postings.groupBy(_BUCKET_COLUMNS).agg(
            F.count("*").alias("postings"),
            F.min("size").alias("least_size"),
            F.min(F.struct("oddness", "id", "size", "rest")).alias("pivot"),
        )
        joined = postings.join(written(buckets.filter("postings > 1")), _BUCKET_COLUMNS)
        filtered = joined.filter(
            self._similar(F.col("rest"), F.col("size"), F.col("least_size"))
        )
        return written(
            filtered.select(*_BUCKET_COLUMNS, "id", "size", "rest", "pivot", "postings")
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs of postings in the same bucket that differ in ``part``, at least one ``outside``."""
        is_large_bucket = F.col("postings") > _SMALL_BUCKET_THRESHOLD
        posting = F.struct("id", "size", "rest", "part").alias("one")
        small_bucket_postings = postings.filter(~is_large_bucket).select(
            *_BUCKET_COLUMNS, "outside", posting
        )
        joined = small_bucket_postings.filter("outside").join(
            small_bucket_postings.select(*_BUCKET_COLUMNS, F.col("one").alias("other")),
            _BUCKET_COLUMNS,
        )
        candidate_pairs = self._possible(joined.filter("one.part <> other.part"))

        large_bucket_postings = postings.filter(is_large_bucket)
        side_counts = F.count_if("outside").alias("outsiders"), F.count_if(
            ~F.col("outside")
        ).alias("insiders")
        buckets = written(
            large_bucket_postings.groupBy(_BUCKET_COLUMNS)
            .agg(*side_counts)
            .filter("outsiders > 0")
        )
        if buckets.isEmpty():
            return candidate_pairs
        sets = self._sets.select(F.col("class_id").alias("id"), "bitmap", "prefixes")
        shared_size = F.col("prefixes")[0]["rest"]
        prefix_index = (
            (shared_size - F.col("rest")) * self._orders + F.col("ordering")
        ).cast("int")
        # Positions before the first token are padded with a value unique to the set, so they never match another set.
        preceding_tokens = (
            F.get("prefixes", prefix_index - lag * self._orders)["token"]
            for lag in range(1, NUM_PRECEDING_TOKENS + 1)
        )
        enriched = (
            large_bucket_postings.join(buckets, _BUCKET_COLUMNS)
            .join(sets, "id")
            .withColumns(
                {
                    "unshared": F.col("size") - shared_size,
                    "earlier": F.array(
                        *(
                            F.coalesce(token, F.xxhash64("id"))
                            for token in preceding_tokens
                        )
                    ),
                }
            )
        )
        return candidate_pairs.union(find_candidate_pairs(enriched, self._percent))

    def _possible(self, candidate_pairs: DataFrame) -> DataFrame:
        """Apply the positional filter: from the first common token on, overlap cannot exceed the smaller ``rest``."""
        can_match = self._similar(
            F.least("one.rest", "other.rest"), F.col("one.size"), F.col("other.size")
        )
        return candidate_pairs.filter(can_match).select(
            "ordering", F.col("one.id").alias("one"), F.col("other.id").alias("other")
        )

    def _verify(self, candidate_pairs: DataFrame) -> DataFrame:
        """Keep the pairs that pass the prefix filter under every ordering, then check their exact similarity."""
        pair_key = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        ordering_mask = F.bit_or(F.expr("shiftleft(1, ordering)")).alias("filters")
        pair_masks = (
            candidate_pairs.filter("one <> other").groupBy(*pair_key).agg(ordering_mask)
        )
        candidates = written(pair_masks.filter(F.bit_count("filters") == self._orders))

        sets = self._sets.select("class_id", "size", "shared")
        for side in ("one", "other"):
            candidates = candidates.join(
                sets.toDF(side, f"{side}_size", f"{side}_set"), side
            )
        overlap = F.size(F.array_intersect("one_set", "other_set")).cast("long")
        sizes = F.col("one_size"), F.col("other_size")
        matches = candidates.filter(self._similar(overlap, *sizes))
        return matches.select(
            "one",
            "other",
            (overlap / (sizes[0] + sizes[1] - overlap)).alias("similarity"),
        )

    def _similar(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (100 + self._percent) >= (size + other_size) * self._percent


@in_small_batches
def drop_near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Drop near-duplicates, keeping the row with the minimum id in each ``JaccardJoin`` component, with all columns.

    Different texts with the same id are treated as separate documents here; if they are near-duplicates, the one with
    the smallest SHA-256 is kept. Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    rows_with_id = docs.filter(F.col("doc_id").isNotNull())
    if (
        rows_with_id.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return _deduplicate_by_min_id(docs, length, percent)
    row_struct = F.struct(*map(column, docs.columns)).alias("document")
    join_keys = ["doc_id", "digest"]
    rows = docs.select(
        "doc_id", "text", F.sha2(text_bytes(), 256).alias("digest"), row_struct
    )
    surrogate_ids = written(
        add_row_numbers(
            rows.select(join_keys).dropna().distinct(),
            list(map(F.col, join_keys)),
            "number",
        )
    )
    rekeyed = join_skewed(rows, surrogate_ids, join_keys, "left").select(
        F.col("number").alias("doc_id"), "text", "document"
    )
    return _deduplicate_by_min_id(written(rekeyed), length, percent).select(
        "document.*"
    )


def _deduplicate_by_min_id(docs: DataFrame, length: int, percent: int) -> DataFrame:
    components = JaccardJoin(docs, length, percent).components()
    return filter_documents(
        docs, components.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
