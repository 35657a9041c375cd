"""A dense neural network with ReLU hidden layers and a sigmoid output, trained with data parallelism.

Spark's ``MultilayerPerceptronClassifier`` supports only sigmoid hidden layers and no mini-batches. Here rows are
randomly partitioned into a fixed number of shards. Each shard runs Adam from the current weights, and the results are
averaged (local SGD; Stich, 2019). A large training set is split into several segments per epoch, with averaging after
each, to limit weight divergence between shards. The model does not depend on the core count or input partitioning.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.ml.splits import ROW_ID, exact_sample_mask
from tablemill.ml.stage import FittedStage
from tablemill.scratch import ScratchTable, checkpoint_to_scratch

log = logging.getLogger(__name__)

_FAN_IN = 8
_STATE_SCHEMA = "shard int, examples double, state binary"
_MAX_SCORING_CELLS = 1 << 22
_MOMENTUM_DECAY = 0.9
_SQUARES_DECAY = 0.999
_EPSILON = 1e-7
# Keeps Adam's moment estimates for unused weights from decaying into subnormal floats, which are slow to compute with.
_NEVER_ZERO = 1e-12


class DenseNetworkClassifier(Estimator):
    """Binary classifier trained on ``features`` and a 0/1 ``label``, holding out ``validation_share`` for validation.

    Rows are sampled by their unique ``ROW_ID``, if present. Every task holds all weights and their two Adam moment
    estimates in memory, so networks with more than ``max_weights`` weights are rejected.
    """

    def __init__(
        self,
        layers: Sequence[int] = (64, 64),
        learning_rate: float = 0.001,
        epochs: int = 10,
        batch_size: int = 32,
        validation_share: float = 0.2,
        seed: int = 42,
        shards: int = 8,
        shard_rows: int = 100_000,
        max_weights: int = 4_000_000,
    ):
        super().__init__()
        self.layers = list(layers)
        self.learning_rate = learning_rate
        self.epochs = epochs
        self.batch_size = batch_size
        self.validation_share = validation_share
        self.seed = seed
        self.shards = shards
        self.shard_rows = shard_rows
        self.max_weights = max_weights

    def _fit(self, dataset: DataFrame) -> "DenseNetworkModel":
        if ROW_ID not in dataset.columns:
            dataset = checkpoint_to_scratch(
                dataset.select(
                    "features", "label", F.monotonically_increasing_id().alias(ROW_ID)
                )
            )
        is_validation = exact_sample_mask(
            dataset, ROW_ID, self.validation_share, self.seed
        )
        train_count, first_vector = (
            dataset.filter(~is_validation)
            .agg(F.count("*"), F.first("features"))
            .first()
        )
        if not train_count:
            raise ValueError("There are no rows to train the network on")
        sizes = [len(first_vector), *self.layers, 1]
        if _count_weights(sizes) > self.max_weights:
            raise ValueError(
                f"A network of sizes {sizes} has more than {self.max_weights} weights"
            )

        num_segments = math.ceil(train_count / (self.shards * self.shard_rows))
        train_table = self._deal(dataset.filter(~is_validation), num_segments)
        state = _initialize_state(sizes, self.seed)
        for epoch in range(self.epochs):
            for segment in range(num_segments):
                train_fn = partial(
                    _train_shards,
                    state,
                    sizes,
                    self.learning_rate,
                    self.batch_size,
                    self.seed + epoch,
                )
                states_df = train_table.rows.filter(
                    F.col("segment") == segment
                ).mapInArrow(train_fn, _STATE_SCHEMA)
                state = _tree_average(states_df, self.shards, state)
        train_table.drop()

        weights = _unpack_state(state)[0].tolist()
        metrics = _compute_validation_metrics(
            DenseNetworkModel(sizes=sizes, weights=weights),
            dataset.filter(is_validation),
        )
        log.info("Trained a network of sizes %s: %s", sizes, metrics)
        return DenseNetworkModel(sizes=sizes, weights=weights, report=metrics)

    def _deal(self, train_df: DataFrame, num_segments: int) -> ScratchTable:
        """Write the rows in random order to a scratch table, partitioned by segment with one file per shard."""
        row_hash = F.xxhash64(ROW_ID, F.lit(self.seed))
        partition_exprs = {
            "shard": F.pmod(row_hash, F.lit(self.shards)),
            "segment": F.pmod(F.xxhash64(row_hash), F.lit(num_segments)),
        }
        assigned_df = train_df.withColumns(
            {name: expr.cast("int") for name, expr in partition_exprs.items()}
        )
        partitioned_df = assigned_df.repartitionById(
            self.shards * num_segments, F.col("segment") * self.shards + F.col("shard")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "segment", row_hash, ROW_ID
        ).withColumn("features", F.unwrap_udt("features"))
        return ScratchTable(
            sorted_df.select("shard", "features", "label", "segment"),
            partition_by=["segment"],
        )


class DenseNetworkModel(FittedStage):
    """Adds ``probability`` and ``prediction`` columns in the same format as Spark ML classifiers."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = _layers(np.array(self["weights"]), self["sizes"])
        num_features = self["sizes"][0]

        @F.arrow_udf("float")
        def predict_probability(features: pa.Array) -> pa.Array:
            vectors = _VectorBatch(features, num_features)
            chunks = np.array_split(
                np.arange(len(features)),
                len(features) * num_features // _MAX_SCORING_CELLS + 1,
            )
            probabilities = [
                _forward_pass(layers, vectors.dense(row_indices))[-1]
                for row_indices in chunks
            ]
            # Casting to float32 hides last-bit rounding differences between identical rows of a matrix product.
            return pa.array(np.concatenate(probabilities).ravel().astype(np.float32))

        positive_prob = F.col("_chance").cast("double")
        return (
            dataset.withColumn("_chance", predict_probability(F.unwrap_udt("features")))
            .withColumn(
                "probability",
                array_to_vector(F.array(1 - positive_prob, positive_prob)),
            )
            .withColumn("prediction", (positive_prob > 0.5).cast("double"))
            .drop("_chance")
        )


def _compute_validation_metrics(
    model: DenseNetworkModel, validation_df: DataFrame
) -> dict[str, float | None]:
    true_class_prob = F.get(vector_to_array("probability"), F.col("label").cast("int"))
    metrics_df = model.transform(validation_df).agg(
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(_EPSILON)))).alias(
            "validation_loss"
        ),
        F.avg((F.col("prediction") == F.col("label")).cast("int")).alias(
            "validation_accuracy"
        ),
    )
    return metrics_df.first().asDict()


class _VectorBatch:
    """A batch of Spark ML vectors. Sparse vectors are densified on demand, only for the requested rows."""

    def __init__(self, vectors: pa.StructArray, width: int):
        values = vectors.field("values")
        indices = vectors.field("indices")
        self._width = width
        self._counts = values.value_lengths().to_numpy()
        self._starts = np.cumsum(self._counts) - self._counts
        self._values = values.flatten().to_numpy()
        self._columns = np.arange(len(self._values)) - np.repeat(
            self._starts, self._counts
        )
        is_sparse = np.repeat(
            indices.is_valid().to_numpy(zero_copy_only=False), self._counts
        )
        self._columns[is_sparse] = indices.flatten().to_numpy()

    def dense(self, row_indices: np.ndarray) -> np.ndarray:
        counts = self._counts[row_indices]
        matrix = np.zeros((len(row_indices), self._width), np.float32)
        value_indices = np.arange(counts.sum()) + np.repeat(
            self._starts[row_indices] - np.cumsum(counts) + counts, counts
        )
        matrix[
            np.repeat(np.arange(len(row_indices)), counts), self._columns[value_indices]
        ] = self._values[value_indices]
        return matrix


def _count_weights(sizes: Sequence[int]) -> int:
    return sum((inputs + 1) * outputs for inputs, outputs in pairwise(sizes))


def _layers(flat_weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split a flat weight vector into one matrix view per layer, with the biases in the last row."""
    shapes = [(inputs + 1, outputs) for inputs, outputs in pairwise(sizes)]
    chunks = np.split(
        flat_weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    )
    return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]


def _unpack_state(state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return views of a training state: the weights, Adam's first and second moments, and the step count."""
    return (*np.split(state[:-1], 3), state[-1:])


def _initialize_state(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Create a training state with Glorot-uniform weights, and zeros for the biases and optimizer state."""
    rng = np.random.default_rng(seed)
    state = np.zeros(3 * _count_weights(sizes) + 1, np.float32)
    for layer in _layers(_unpack_state(state)[0], sizes):
        limit = math.sqrt(6 / sum(layer[:-1].shape))
        layer[:-1] = rng.uniform(-limit, limit, layer[:-1].shape)
    return state


def _forward_pass(layers: Sequence[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs followed by each layer's activations."""
    activations = [inputs]
    for layer in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
    logits = activations[-1] @ layers[-1][:-1] + layers[-1][-1]
    return [*activations, (1 + np.tanh(logits / 2)) / 2]


def _compute_gradient(
    layers: Sequence[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean log loss by backpropagation and return it as a flat vector."""
    *layer_inputs, probabilities = _forward_pass(layers, inputs)
    error = (probabilities - labels[:, None]) / len(labels)
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(layer_inputs)):
        gradients += [error.sum(axis=0), (layer_input.T @ error).ravel()]
        if layer is not layers[0]:
            error = (error @ layer[:-1].T) * (layer_input > 0)
    return np.concatenate(gradients[::-1])


def _train_shards(
    start: np.ndarray,
    sizes: Sequence[int],
    learning_rate: float,
    batch_size: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard from the ``start`` state, taking one Adam step per mini-batch, and yield its final state."""
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        rows = pa.concat_batches(list(shard_batches))
        state = start.copy()
        weights, first_moment, second_moment, steps = _unpack_state(state)
        layers = _layers(weights, sizes)
        inputs = _VectorBatch(rows["features"], sizes[0])
        labels = rows["label"].to_numpy().astype(np.float32)
        permutation = np.random.default_rng(seed).permutation(len(rows))
        for batch_indices in np.array_split(
            permutation, math.ceil(len(rows) / batch_size)
        ):
            gradient = (
                _compute_gradient(
                    layers, inputs.dense(batch_indices), labels[batch_indices]
                )
                + _NEVER_ZERO
            )
            steps += 1
            first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARES_DECAY) * (
                gradient * gradient - second_moment
            )
            step_size = (
                learning_rate
                * math.sqrt(1 - _SQUARES_DECAY ** steps[0])
                / (1 - _MOMENTUM_DECAY ** steps[0])
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        yield _serialize_state(shard, len(rows), state)


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries.tolist()))


def _serialize_state(
    shard: int, num_examples: float, state: np.ndarray
) -> pa.RecordBatch:
    payload = state.astype(np.float32).tobytes()
    return pa.record_batch(
        {
            "shard": np.array([shard], np.int32),
            "examples": [float(num_examples)],
            "state": [payload],
        }
    )


def _average_states(states: pa.Table) -> pa.Table:
    """Average the states of adjacent shards, weighted by example count and summed in shard order for determinism."""
    shards, example_counts, payloads = (
        values.to_pylist() for values in states.sort_by("shard").columns[:3]
    )
    weighted_sum = sum(
        np.frombuffer(payload, np.float32) * np.float64(count)
        for count, payload in zip(example_counts, payloads)
    )
    return pa.table(
        _serialize_state(
            shards[0] // _FAN_IN,
            sum(example_counts),
            weighted_sum / sum(example_counts),
        )
    )


def _tree_average(states: DataFrame, shards: int, default: np.ndarray) -> np.ndarray:
    """Average the shard states with a tree reduction, so no machine receives more than ``_FAN_IN`` states at once."""
    while shards > _FAN_IN:
        grouped = states.withColumn("group", F.floor(F.col("shard") / _FAN_IN)).groupBy(
            "group"
        )
        states = grouped.applyInArrow(_average_states, _STATE_SCHEMA)
        shards = math.ceil(shards / _FAN_IN)
    collected_states = states.toArrow()
    return (
        np.frombuffer(_average_states(collected_states)["state"][0].as_py(), np.float32)
        if len(collected_states)
        else default
    )
