"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), unpruned.

N-grams are counted from the highest order down. Each distinct n-gram has one representative occurrence, which at the
next lower order increments the continuation count of its suffix and adds its count to the totals of its context. Each
order is stored as sorted hash arrays, one file per shard. For scoring, n-grams are shuffled to their shards, and a
worker memory-maps only that shard's files, so the model can be far larger than any single machine's memory.

Tokens are ASCII-lowercased words plus one end token per text. The context of the first words is padded with begin
markers.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.array_files import ArrayFolder
from tablemill.llm.arrays import (
    HashGroups,
    FactorizedGroups,
    lengths_to_bounds,
    chain,
    mix_hash,
    segment_sums,
)
from tablemill.llm.blocks import (
    Arrays,
    Block,
    BlockStore,
    LookupGenerator,
    ShardHandler,
    LookupRequest,
    load_vocabulary,
    build_word_blocks,
)
from tablemill.llm.hash_arrays import build_hash_table, lookup_rows
from tablemill.llm.packets import to_records, choose_shard_bits
from tablemill.llm.texts import select_texts_with_id_flag, restore_nullable_ids
from tablemill.llm.workers import in_small_batches
from tablemill.scratch import eager_shuffle_cleanup, written
from tablemill.session import changed_settings, get_shuffle_partitions
from tablemill.sources.filesystem import Folder

_BEGIN, _END = mix_hash(np.array([1, 2]))
_DESCRIPTION = "model.json"
_BITS_IN_A_SHARD = 48
_WORTH_A_WAVE = 5_000_000

# Context statistics of an n-gram: the total count of its extensions, and how many of them have count 1, 2 and 3+.
_EXTENSIONS = ("once", "twice", "often")
_CONTEXT_FIELDS = [("total", "u8"), *((name, "u4") for name in _EXTENSIONS)]
_TALLIES = "n1 long, n2 long, n3 long, n4 long, ngrams long, total long, tokens long"
_TOLD = np.dtype([("count", "u8"), ("represented_elsewhere", "?")])
_LOOKUP = np.dtype([("key", "u8"), ("length", "u1")])
_ENTRY = np.dtype(
    [("count", "f4"), ("total", "f4"), ("backoff", "f4"), ("occurrences", "f4")]
)


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and global statistics of a trained model.

    ``discounts`` holds the discounts for counts of 1, 2 and 3+ for each n-gram length, starting at 1. ``total`` and
    ``backoff`` belong to the empty context. ``tokens`` and ``vocabulary`` are the total and distinct training token
    counts.
    """

    uri: str
    shard_bits: int
    discounts: Sequence[Sequence[float]]
    total: int
    backoff: float
    tokens: int
    vocabulary: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model that ``train_language_model`` saved to ``path``."""
        metadata = json.loads(Folder(spark, path).read(_DESCRIPTION))
        return cls(**{**metadata, "uri": ArrayFolder.create(spark, path).uri})


class BlockedCorpus:
    """A corpus split into reusable blocks, accepted by training and scoring in place of a DataFrame.

    Training caches the highest-order n-gram counts in the blocks. Scoring the corpus with the ``model`` trained on it
    therefore skips the shard lookups for those n-grams, and for lower-order n-grams that occurred only once.
    """

    def __init__(self, docs: DataFrame):
        self.sparkSession = docs.sparkSession
        self.blocks = _build_corpus_blocks(docs)
        self.model: LanguageModel | None = None

    def drop(self) -> None:
        """Delete the stored blocks. Existing models and scores remain valid."""
        self.blocks.drop()


@in_small_batches
def train_language_model(
    docs: DataFrame | BlockedCorpus, path: str, order: int = 3
) -> LanguageModel:
    """Train a model on n-grams of up to ``order`` tokens and save it to the new folder ``path``.

    ``path`` must be accessible from all workers. Every row is counted, including duplicates and rows without an id. A
    null or empty text contributes only an end token. An n-gram length with too little data to estimate discounts falls
    back to 0.5, 1 and 1.5. A model trained on empty input treats every token as the same unknown word. A very long text
    is processed unsplit in its own block, which needs about 90 bytes of memory per word.
    """
    spark = docs.sparkSession
    if order < 1:
        raise ValueError("order must be positive")
    if Folder(spark, path).has(_DESCRIPTION):
        raise FileExistsError(f"{path} already holds a model")
    is_blocked = isinstance(docs, BlockedCorpus)
    if is_blocked:
        # Training overwrites the previous model's cached counts, even if it fails partway.
        docs.model = None
    blocks = docs.blocks if is_blocked else _build_corpus_blocks(docs)
    folder = ArrayFolder.create(spark, path)
    shard_bits = choose_shard_bits(spark, blocks.keys)
    discounts = []
    for length in range(order, 0, -1):
        cache_counts = is_blocked and length == order
        handler = ShardHandler(
            _count_dtype(length, order),
            _TOLD,
            partial(_store_counts, folder, length, shard_bits, cache_counts),
        )
        count_block = partial(_count, length, order, shard_bits, cache_counts)
        block_stats = blocks.inquire(
            count_block, handler, _TALLIES, shard_bits=shard_bits
        )
        with eager_shuffle_cleanup(spark):
            *count_of_counts, distinct, total, tokens = (
                value or 0 for value in block_stats.groupBy().sum().first()
            )
        discounts.insert(0, estimate_discounts(*count_of_counts))
    discount_mass = np.dot(
        discounts[0],
        [
            count_of_counts[0],
            count_of_counts[1],
            distinct - count_of_counts[0] - count_of_counts[1],
        ],
    )
    model = LanguageModel(
        folder.uri,
        shard_bits,
        discounts,
        total,
        discount_mass / total if total else 1.0,
        tokens,
        distinct,
    )
    Folder(spark, path).publish(_DESCRIPTION, json.dumps(asdict(model)))
    if is_blocked:
        docs.model = model
    else:
        blocks.drop()
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if n1 and n2 and n3:
        ratio = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * ratio * n2 / n1,
            2 - 3 * ratio * n3 / n2,
            3 - 4 * ratio * n4 / n3,
        ]
        if min(discounts) > 0:
            return discounts
    return [0.5, 1.0, 1.5]


@in_small_batches
def score_documents(
    docs: DataFrame | BlockedCorpus, model: LanguageModel, waves: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the log10 probability of the text, and ``base_score`` is its log10 probability under an add-one
    smoothed unigram model. ``n_known`` counts the tokens seen in training; all others map to a single unknown word. The
    corpus is scored in up to ``waves`` sequential batches, which reduces peak shuffle disk usage without affecting the
    results.

    Every row is scored independently, regardless of its id or any duplicates. A null or empty text is scored as just an
    end token. Other columns are ignored, and empty input returns no rows. A very long text is processed unsplit in its
    own block, which needs about 200 bytes of memory per word.
    """
    is_blocked = isinstance(docs, BlockedCorpus)
    order = len(model.discounts)
    spark = docs.sparkSession
    blocks = docs.blocks if is_blocked else _build_corpus_blocks(docs)
    # Unigrams are always looked up because their occurrence counts are needed.
    max_lookup_length = (
        max(order - 1, 1) if is_blocked and docs.model == model else order
    )
    waves = min(waves, blocks.keys // _WORTH_A_WAVE + 1)
    shard_bits = max(
        model.shard_bits,
        choose_shard_bits(spark, blocks.keys * max_lookup_length // waves),
    )
    handler = ShardHandler(
        _LOOKUP, _ENTRY, partial(_look_up, model, max_lookup_length, shard_bits)
    )
    schema = "doc_id long, named boolean, n_tokens long, n_known long, base_score double, score double"
    wave_scores = []
    num_partitions = max(
        get_shuffle_partitions(spark) // waves, spark.sparkContext.defaultParallelism
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        for wave in range(waves):
            block_ids = blocks.numbers.filter(
                F.pmod(F.col("block") + F.shiftright("block", 20), F.lit(waves)) == wave
            )
            scored = blocks.inquire(
                partial(_score_block, model, max_lookup_length),
                handler,
                schema,
                block_ids,
                shard_bits,
            )
            wave_scores.append(written(scored))
    if not is_blocked:
        blocks.drop()
    scores = restore_nullable_ids(reduce(lambda acc, df: acc.union(df), wave_scores))
    return scores.withColumn("perplexity", 10 ** (-F.col("score") / F.col("n_tokens")))


@in_small_batches
def _build_corpus_blocks(docs: DataFrame) -> BlockStore:
    return build_word_blocks(select_texts_with_id_flag(docs), lower_case=True)


def _load_tokens(block: Block) -> tuple[FactorizedGroups, np.ndarray, Arrays]:
    """Return the tokens with begin and end markers added to each text, the text bounds, and the other columns."""
    words, word_bounds, columns = load_vocabulary(block)
    bounds = lengths_to_bounds(np.diff(word_bounds) + 2)
    marker_ids = np.tile([len(words.keys), len(words.keys) + 1], len(bounds) - 1)
    token_ids = np.insert(words.numbers, np.repeat(word_bounds, 2)[1:-1], marker_ids)
    return (
        FactorizedGroups(np.append(words.keys, [_BEGIN, _END]), token_ids),
        bounds,
        columns,
    )


def _group_ngrams(
    tokens: FactorizedGroups, bounds: np.ndarray, length: int, shard_bits: int
) -> FactorizedGroups | HashGroups:
    """Group token positions by the n-gram ending at each, masking out hash bits that the tables do not store."""
    if length == 1:
        return tokens
    hashes = token_hashes = tokens.spread(tokens.keys)
    for _ in range(length - 1):
        contexts = np.roll(hashes, 1)
        contexts[bounds[:-1]] = _BEGIN
        hashes = chain(contexts, token_hashes)
    hashes &= ~np.uint64((1 << max(64 - shard_bits - _BITS_IN_A_SHARD, 0)) - 1)
    return HashGroups(hashes)


def _count_dtype(length: int, order: int) -> np.dtype:
    context_fields = _CONTEXT_FIELDS if length < order else []
    return np.dtype(
        [
            ("key", "u8"),
            ("count", "u4"),
            *context_fields,
            *([("occurrences", "u4")] if length == 1 else []),
        ]
    )


def _count(
    length: int, order: int, shard_bits: int, remember: bool, block: Block
) -> LookupGenerator:
    """Send partial counts for one n-gram length, then save the global counts of the n-grams this block represents.

    If ``remember`` is set, also cache the count of the n-gram at every position for scoring.
    """
    tokens, bounds, _ = _load_tokens(block)
    groups = _group_ngrams(tokens, bounds, length, shard_bits)
    is_predicted = np.ones(bounds[-1], bool)
    is_predicted[bounds[:-1]] = False
    higher_counts, to_send = (
        block.load(f"length{length + 1}")["represented"] if length < order else None
    ), slice(None)
    if 1 < length < order:
        # An n-gram contributes nothing if other blocks represent all higher-order n-grams that start or end with it.
        to_send = groups.sums((higher_counts > 0) | np.roll(higher_counts > 0, -1)) > 0

    def compute_partial_counts() -> dict[str, np.ndarray]:
        increments = {"count": is_predicted, "occurrences": is_predicted}
        if length < order:
            next_counts = np.roll(higher_counts, -1)
            increments |= {
                "count": higher_counts > 0,
                "total": next_counts,
                "once": next_counts == 1,
                "twice": next_counts == 2,
                "often": next_counts > 2,
            }
        return {
            name: groups.sums(increments[name])[to_send]
            for name in _count_dtype(length, order).names[1:]
        }

    responses = yield LookupRequest(groups.keys[to_send], compute_partial_counts)

    if remember:
        downcast_counts = responses["count"].astype(
            np.min_scalar_type(responses["count"].max())
        )
        block.save(f"counts{length}", counts=groups.spread(downcast_counts))
    counts = np.where(responses["represented_elsewhere"], 0, responses["count"])
    if length > 1:
        represented = np.zeros(bounds[-1], np.min_scalar_type(counts.max(initial=0)))
        represented[groups.firsts[to_send]] = counts
        block.save(f"length{length}", represented=represented)
    count_of_counts = [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]
    yield [
        [int(value)]
        for value in (
            *count_of_counts,
            np.count_nonzero(counts),
            counts.sum(),
            is_predicted.sum(),
        )
    ]


def _store_counts(
    folder: ArrayFolder,
    length: int,
    shard_bits: int,
    tell_all: bool,
    shard: int,
    shares: np.ndarray,
) -> np.ndarray:
    """Aggregate the partial counts in ``shares`` and store them as one shard of one n-gram length.

    The first block to send an n-gram receives its global count, and the others receive 0. If ``tell_all`` is set, the
    others also receive the count, flagged as ``represented_elsewhere``.
    """
    groups = HashGroups(shares["key"])
    counts = {name: groups.sums(shares[name]) for name in shares.dtype.names[1:]}
    table = build_hash_table(
        groups.keys, counts, shard_bits, np.uint64 if length == 1 else np.uint32
    )
    folder.save(f"{length}-grams-{shard}", table)
    responses = np.zeros(len(shares), _TOLD)
    if tell_all:
        responses["count"], responses["represented_elsewhere"] = (
            groups.spread(counts["count"]),
            True,
        )
    (
        responses["count"][groups.firsts],
        responses["represented_elsewhere"][groups.firsts],
    ) = (counts["count"], False)
    return responses


def _score_block(
    model: LanguageModel, longest_asked: int, block: Block
) -> LookupGenerator:
    tokens, bounds, columns = _load_tokens(block)
    order = len(model.discounts)
    lengths = range(1, longest_asked + 1)
    ngram_groups = [
        _group_ngrams(tokens, bounds, length, model.shard_bits) for length in lengths
    ]
    lookup_masks = [np.ones(len(groups.keys), bool) for groups in ngram_groups]
    if has_cached_counts := longest_asked < order:
        for length, groups in zip(lengths[1:], ngram_groups[1:]):
            lookup_masks[length - 1] = ~_find_singleton_ngrams(block, length, order)[
                groups.firsts
            ]
    keys = np.concatenate(
        [groups.keys[mask] for groups, mask in zip(ngram_groups, lookup_masks)]
    )
    sizes = [np.count_nonzero(mask) for mask in lookup_masks]
    responses = yield LookupRequest(
        keys, lambda: {"length": np.repeat(np.array(lengths, np.uint8), sizes)}
    )

    responses = np.split(responses, np.cumsum(sizes))

    def iter_position_entries() -> Iterator[np.ndarray]:
        for length, groups, mask, entries in zip(
            lengths, ngram_groups, lookup_masks, responses
        ):
            if not mask.all():
                entries = _fill_singleton_entries(
                    entries, mask, model.discounts[length][0]
                )
            yield entries.take(groups.spread(np.arange(len(entries), dtype=np.int32)))
        if has_cached_counts:
            yield to_records(_ENTRY, count=block.load(f"counts{order}")["counts"])

    probability, total, backoff = 1 / (model.vocabulary + 1), model.total, model.backoff
    for entries, discounts in zip(iter_position_entries(), model.discounts):
        discounted = entries["count"] - np.array([0, *discounts]).take(
            entries["count"].astype(np.int64), mode="clip"
        )
        probability = discounted / np.maximum(total, 1) + backoff * probability
        total = np.roll(entries["total"], 1)
        backoff = np.roll(entries["backoff"], 1)
    occurrences = ngram_groups[0].spread(responses[0]["occurrences"].astype(np.float64))
    base_probability = (occurrences + 1) / (model.tokens + model.vocabulary + 1)
    probability[bounds[:-1]] = base_probability[bounds[:-1]] = 1
    sums = (
        segment_sums(values, bounds)
        for values in (
            occurrences > 0,
            np.log10(base_probability),
            np.log10(probability),
        )
    )
    yield columns["doc_id"], columns["named"], np.diff(bounds) - 1, *sums


def _find_singleton_ngrams(block: Block, length: int, order: int) -> np.ndarray:
    """Return a mask of the end positions of n-grams that occurred only once in training and are followed by a token.

    Such an n-gram has a count of 1, as do its extension and all higher-order n-grams that have it as a suffix.
    """
    singleton_masks = [
        block.load(f"length{n}")["represented"] == 1 for n in range(length, order + 1)
    ]
    return np.all(singleton_masks, axis=0) & np.roll(singleton_masks[1], -1)


def _fill_singleton_entries(
    responses: np.ndarray, lookup_mask: np.ndarray, discount: float
) -> np.ndarray:
    """Fill in the entries of singleton n-grams that were not looked up.

    Each has exactly one extension, so its backoff weight is the ``discount`` for a count of 1.
    """
    entries = to_records(
        _ENTRY, count=np.ones(len(lookup_mask), np.float32), total=1, backoff=discount
    )
    entries[lookup_mask] = responses
    return entries


def _look_up(
    model: LanguageModel,
    longest: int,
    shard_bits: int,
    shard: int,
    questions: np.ndarray,
) -> np.ndarray:
    responses = np.empty(len(questions), _ENTRY)
    for length in range(1, longest + 1):
        table = ArrayFolder(model.uri).load(
            f"{length}-grams-{shard >> shard_bits - model.shard_bits}"
        )
        entries = to_records(
            _ENTRY, count=table["count"], occurrences=table.get("occurrences", 0)
        )
        if length < len(model.discounts):
            discount_mass = np.dot(
                model.discounts[length], [table[name] for name in _EXTENSIONS]
            )
            entries["total"] = table["total"]
            entries["backoff"] = np.where(
                table["total"] > 0, discount_mass / np.maximum(table["total"], 1), 1
            )
        indices = np.flatnonzero(questions["length"] == length)
        responses[indices] = entries.take(
            lookup_rows(table, questions["key"][indices], model.shard_bits)
        )
    return responses
