"""Exact deduplication of full texts using Patricia tries.

Each input partition is deduplicated locally first, so a text that makes up a third of the corpus is shuffled only about
once per partition. The distinct texts are then repartitioned by length and content hash and inserted into one trie per
partition, whose terminal nodes store the representative ids. Hashes are used only for partitioning; equality is checked
on the bytes. Subtrees that exceed a task's memory budget are spilled to shared storage and repartitioned in the next
round.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.llm.radix_trie import RadixTrie, Terminal
from tablemill.llm.selection import filter_documents
from tablemill.llm.texts import select_texts_with_ids, text_bytes
from tablemill.llm.workers import in_small_batches
from tablemill.scratch import ScratchTable
from tablemill.session import get_shuffle_partitions

# A row is in one of three states. Pending: it has a text and represents ``weight`` rows. Merged: it points to the
# pending row ``owner`` from round ``folded_in``. Resolved: it has a digest and its group's owner and weight.
# ``leads`` distinguishes the owner's row from other rows with the same identifier.
_STATE_SCHEMA = pa.schema(
    {
        "identifier": pa.int64(),
        "owner": pa.int64(),
        "weight": pa.int64(),
        "leads": pa.bool_(),
        "folded_in": pa.int32(),
        "digest": pa.binary(),
        "text": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20


@in_small_batches
def find_copies(
    docs: DataFrame, keep: str = "smallest", memory_bytes: int = 96 << 20
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for each document.

    Among identical texts, the one with the smallest or largest id is kept, depending on ``keep``. ``memory_bytes``
    limits the size of each task's trie and does not affect the result; a single text above the limit is still handled.

    A null text is treated as empty. Duplicate rows are counted individually, and at most one of them is kept. A row
    with a null id is never compared and is kept as a group of one. Other columns are ignored, and empty input produces
    an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(name: str) -> Column:
        # The trie keeps the smallest identifier. Bitwise NOT reverses the sort order and is its own inverse.
        return F.col(name) if keep == "smallest" else F.bitwise_not(name)

    texts = select_texts_with_ids(docs).select(
        apply_keep_order("doc_id").alias("identifier"), "text"
    )
    groups = _resolve_duplicates(
        texts.mapInArrow(
            partial(_preaggregate_partition, memory_bytes),
            from_arrow_schema(_STATE_SCHEMA),
        ),
        memory_bytes,
    )
    rows_with_id = groups.select(
        apply_keep_order("identifier"),
        apply_keep_order("owner"),
        "weight",
        "leads",
        "digest",
    )
    null_id = F.lit(None).cast("long")
    rows_without_id = docs.where(F.col("doc_id").isNull())
    rows_without_id = rows_without_id.select(
        null_id, null_id, F.lit(1), F.lit(True), _text_digest()
    )
    return rows_with_id.union(rows_without_id).toDF(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, with all their columns."""
    return filter_documents(docs, find_copies(docs, keep), digest=_text_digest())


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _resolve_duplicates(rows: DataFrame, memory_bytes: int) -> DataFrame:
    """Run deduplication rounds until no row is pending, then propagate each owner's result to its merged rows."""
    is_pending = F.col("text").isNotNull()
    is_merged = F.col("folded_in").isNotNull()
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    round_outputs = []
    while num_partitions:
        # Merged rows only pass through, so distribute them by their own identifiers.
        partition_key = F.xxhash64(
            F.lit(len(round_outputs)),
            F.octet_length("text"),
            "digest",
            F.when(is_merged, F.col("identifier")),
        )
        deduplicate = partial(
            _deduplicate_partition, memory_bytes, len(round_outputs) + 1
        )
        output = ScratchTable(
            rows.repartition(num_partitions, partition_key).mapInArrow(
                deduplicate, rows.schema
            ),
            texts=F.count("text"),
            size=F.sum(F.octet_length("text") + 1024),
        )
        round_outputs.append(output.rows)
        rows = output.rows.where(is_pending)
        num_partitions = min(
            output.totals["texts"],
            math.ceil(2 * (output.totals["size"] or 0) / memory_bytes),
        )

    all_rows = reduce(lambda acc, df: acc.union(df), round_outputs)
    resolved = all_rows.where(~is_pending & ~is_merged).select(
        "identifier", "owner", "weight", "leads", "digest"
    )
    # Resolve in reverse order, because a merged row's owner may itself have been merged in a later round.
    for round_number in reversed(range(len(round_outputs))):
        merged = all_rows.where(F.col("folded_in") == round_number).selectExpr(
            "identifier", "digest", "owner AS via"
        )
        owner_results = resolved.select(
            F.col("identifier").alias("via"), "digest", "owner", "weight"
        ).distinct()
        duplicates = (
            merged.join(owner_results, ["via", "digest"])
            .drop("via")
            .withColumn("leads", F.lit(False))
        )
        resolved = resolved.unionByName(duplicates)
        if round_number:
            resolved = ScratchTable(resolved).rows
    return resolved


def _preaggregate_partition(
    memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within one input partition, flushing the whole trie whenever it exceeds the memory budget."""

    def generate_rows() -> Iterator[tuple]:
        trie = RadixTrie(math.inf)
        for identifier, text in _values(batches, "identifier", "text"):
            trie.insert(text, identifier)
            if trie.size() > memory_bytes:
                yield from _iter_unresolved_rows(trie.items(), 0)
                trie = RadixTrie(math.inf)
        yield from _iter_unresolved_rows(trie.items(), 0)

    return _to_record_batches(generate_rows())


def _deduplicate_partition(
    memory_bytes: int, round_number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve the texts that fit in this partition's trie, and leave spilled texts pending."""

    def generate_rows() -> Iterator[tuple]:
        trie = RadixTrie(memory_bytes)
        for row in _values(batches, *_STATE_SCHEMA.names):
            identifier, _, weight, *_, text = row
            yield from (
                [row]
                if text is None
                else _iter_unresolved_rows(
                    trie.insert(text, identifier, weight), round_number
                )
            )
        for text, group in trie.items():
            digest = hashlib.sha256(text).digest()
            for index, identifier in enumerate([group.owner, *group.others]):
                yield identifier, group.owner, group.weight, index == 0, None, digest, None

    return _to_record_batches(generate_rows())


def _iter_unresolved_rows(
    entries: Iterable[tuple[bytes, Terminal]], round_number: int
) -> Iterator[tuple]:
    for text, group in entries:
        digest = hashlib.sha256(text).digest()
        yield group.owner, None, group.weight, None, None, digest, text
        for identifier in group.others:
            yield identifier, group.owner, None, None, round_number, digest, None


def _values(batches: Iterable[pa.RecordBatch], *column_names: str) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(batch[name].slice(start, 256).to_pylist() for name in column_names)
            )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while True:
        batch_rows, batch_bytes = [], 0
        for row in rows:
            batch_rows.append(row)
            batch_bytes += 256 + len(row[-1] or b"")
            if batch_bytes > _BATCH_BYTES:
                break
        if not batch_rows:
            return
        yield pa.record_batch(list(map(list, zip(*batch_rows))), _STATE_SCHEMA)
