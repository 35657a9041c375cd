"""Shuffle fixed-width records in batches.

A corpus has about as many n-grams as words, and one Spark row per n-gram costs several times the size of the data.
All records from one sender to one receiver are therefore batched into a single row, called a packet. A record's shard
is given by the leading bits of its hash.

With very many shards, a sender has so few records per shard that packets would degenerate to single records. In that
case the shuffle uses two stages, through relays that each serve a group of senders and a range of shards.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    lengths_to_bounds,
    stable_argsort,
    invert_permutation,
    run_starts,
)
from tablemill.session import get_shuffle_partitions

PACKET_SCHEMA = "sender long, receiver long, records binary"
DIRECT_BITS_SETTING = "spark.tablemill.directShardBits"

_RECORDS_PER_SHARD = 1_200_000


def to_records(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Combine equal-length columns into a structured array."""
    records = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def choose_shard_bits(spark: SparkSession, records: int) -> int:
    """Return enough shard bits for each shard to fit in task memory, with at least one shard per shuffle partition."""
    return max(
        records // _RECORDS_PER_SHARD, get_shuffle_partitions(spark) - 1, 1
    ).bit_length()


def assign_shards(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard id of each hash."""
    return (hashes >> (64 - shard_bits)).view(np.int64)


def address(records: np.ndarray, shards: np.ndarray, sender: int) -> pa.RecordBatch:
    """Partition records into one packet per non-empty shard, preserving their order within each shard."""
    if not _is_sorted(shards):
        order = stable_argsort(shards)
        records = records.take(order)
        shards = shards[order]
    starts = run_starts(shards)
    return pack(records, np.append(starts, len(shards)), sender, shards[starts])


def pack(
    records: np.ndarray, bounds: np.ndarray, sender: int, receivers: np.ndarray
) -> pa.RecordBatch:
    """Serialize each range of records delimited by ``bounds`` into a packet.

    Packets are byte-transposed (all first bytes, then all second bytes, and so on), which Spark compresses far better
    than consecutive records.
    """
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    offsets = bounds.tolist()
    payloads = pa.array(
        [
            matrix[start:end].T.copy().tobytes()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "sender": np.full(len(receivers), sender),
            "receiver": receivers,
            "records": payloads,
        }
    )


def unpack_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize packets in sender order and return the records, the packet bounds and the senders."""
    senders = packets["sender"].to_numpy()
    payloads = [value.as_buffer() for value in packets["records"]]
    order = [
        index
        for index in np.argsort(senders, kind="stable").tolist()
        if len(payloads[index])
    ]
    bounds = lengths_to_bounds(
        [len(payloads[index]) // dtype.itemsize for index in order]
    )
    matrix = np.empty((bounds[-1], dtype.itemsize), np.uint8)
    offsets = bounds.tolist()
    for index, start, end in zip(order, offsets, offsets[1:]):
        matrix[start:end] = (
            np.frombuffer(payloads[index], np.uint8).reshape(dtype.itemsize, -1).T
        )
    return matrix.reshape(-1).view(dtype), bounds, senders[order]


class Route(NamedTuple):
    """A plan for shuffling records of dtype ``layout`` to shards by their ``hashes``.

    Senders partition records by the leading ``first_bits`` bits of the hash.
    """

    layout: np.dtype
    hashes: Callable[[np.ndarray], np.ndarray]
    shard_bits: int
    first_bits: int

    @classmethod
    def plan(
        cls, spark: SparkSession, dtype: np.dtype, hash_func: Callable, shard_bits: int
    ) -> "Route":
        """Choose a direct route for few shards or a relayed one for many. Shards get the same records either way."""
        is_direct = shard_bits <= int(spark.conf.get(DIRECT_BITS_SETTING, "13"))
        return cls(
            dtype,
            hash_func,
            shard_bits,
            shard_bits if is_direct else (shard_bits + 1) // 2,
        )

    def send(self, records: np.ndarray, sender: int) -> pa.RecordBatch:
        """Partition one sender's records into packets."""
        return address(
            records, assign_shards(self.hashes(records), self.first_bits), sender
        )

    def deliver(
        self,
        packets: DataFrame,
        handler: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and call ``handler(shard, shard_packets)`` once per shard, including empty shards."""

        def forward(relay_key: tuple, incoming: pa.Table) -> pa.Table:
            records = unpack_packets(incoming, self.layout)[0]
            return pa.table(
                address(
                    records,
                    assign_shards(self.hashes(records), self.shard_bits),
                    relay_key[0].as_py(),
                )
            )

        if self.first_bits < self.shard_bits:
            packets = self._by_relay(packets).applyInArrow(forward, PACKET_SCHEMA)
        spark = packets.sparkSession
        num_shards = 1 << self.shard_bits
        all_packets = packets.union(
            empty_packets(
                spark.range(num_shards, numPartitions=num_shards // 100_000 + 1)
            )
        )
        sharded = all_packets.withColumn("shard", F.col("receiver").cast("int"))
        grouped = sharded.repartitionById(
            get_shuffle_partitions(spark), "shard"
        ).groupBy("shard")
        return grouped.applyInArrow(
            lambda key, table: handler(key[0].as_py(), table), schema
        )

    def ask(
        self,
        packets: DataFrame,
        handler: Callable[[int, np.ndarray], np.ndarray],
        response_dtype: np.dtype,
    ) -> DataFrame:
        """Call ``handler(shard, records)`` on each shard and return reply packets addressed to the original senders.

        ``handler`` must return one record of ``response_dtype`` per request record.
        """

        def handle_requests(shard: int, requests: pa.Table) -> pa.Table:
            records, bounds, senders = unpack_packets(requests, self.layout)
            return pa.table(pack(handler(shard, records), bounds, shard, senders))

        def forward_replies(
            relay_key: tuple, requests: pa.Table, replies: pa.Table
        ) -> pa.Table:
            records, bounds, senders = unpack_packets(requests, self.layout)
            responses = unpack_replies(
                replies,
                response_dtype,
                assign_shards(self.hashes(records), self.shard_bits),
            )
            return pa.table(pack(responses, bounds, relay_key[0].as_py(), senders))

        replies = self.deliver(packets, handle_requests, PACKET_SCHEMA)
        if self.first_bits == self.shard_bits:
            return replies
        return (
            self._by_relay(packets)
            .cogroup(replies.groupBy("receiver"))
            .applyInArrow(forward_replies, PACKET_SCHEMA)
        )

    def _by_relay(self, packets: DataFrame) -> GroupedData:
        """Group packets by relay. There are as many relays as shards, numbered in order of the shards they serve."""
        num_groups = 1 << (self.shard_bits - self.first_bits)
        relayed = packets.withColumn(
            "relay",
            F.col("receiver") * num_groups
            + F.pmod(F.xxhash64("sender"), F.lit(num_groups)),
        )
        return relayed.repartition(
            get_shuffle_partitions(packets.sparkSession), "relay"
        ).groupBy("relay")


def unpack_replies(
    replies: pa.Table, dtype: np.dtype, shards: np.ndarray
) -> np.ndarray:
    """Deserialize reply packets and restore request order, given the shard each request was sent to."""
    responses = unpack_packets(replies, dtype)[0]
    return (
        responses
        if _is_sorted(shards)
        else responses.take(invert_permutation(stable_argsort(shards)))
    )


def empty_packets(receivers: DataFrame) -> DataFrame:
    """Create an empty packet for each receiver id in a single-column DataFrame."""
    return receivers.select(F.lit(-1), *receivers.columns, F.lit(b""))


def _is_sorted(shards: np.ndarray) -> bool:
    return (shards[1:] >= shards[:-1]).all()
