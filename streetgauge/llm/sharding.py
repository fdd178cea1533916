"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a permutation of the lookup table's slots, which is its preference list. In
round-robin order, every shard claims the first free slot in its list. Slot counts therefore differ by at most
one, and adding or removing a shard reassigns few slots among the others. Assigning a document takes one hash
and one lookup.
"""

import hashlib
import itertools
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from streetgauge.llm.arrays import next_prime

DEFAULT_NUM_SLOTS = 65_537
MAX_TABLE_BYTES = 128 * 2**20
_BYTES_PER_SLOT = 32

# Shard names, or a mapping from name to weight (the number of slots claimed per round).
Shards = Collection[str] | Mapping[str, int]


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names are unchanged when the count grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Shards, num_slots: int = DEFAULT_NUM_SLOTS) -> list[str]:
    """Return the shard name for each slot. The result does not depend on the order of ``shards``.

    ``num_slots`` must be prime and should be at least 100 times the shard count. Keep it fixed when resharding.
    """
    weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not all(weights) or min(weights.values(), default=0) < 1:
        raise ValueError(
            "there must be shards, each with a name and a weight of at least 1"
        )
    if (
        num_slots * (_BYTES_PER_SLOT + max(len(name.encode()) for name in weights))
        > MAX_TABLE_BYTES
    ):
        raise ValueError(f"a table of {num_slots} slots is too large to broadcast")
    if num_slots != next_prime(num_slots) or num_slots < sum(weights.values()):
        raise ValueError(
            "the number of slots must be a prime, and no less than the weights together"
        )

    preferences = {name: _slot_permutation(name, num_slots) for name in weights}
    round_robin = itertools.cycle(
        name for name in sorted(weights) for _ in range(weights[name])
    )
    table = [""] * num_slots
    for name in itertools.islice(round_robin, num_slots):
        table[next(slot for slot in preferences[name] if not table[slot])] = name
    return table


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    num_slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add or replace ``slot`` and ``shard`` without a shuffle. The key is cast to string before hashing.

    Rows with equal keys go to the same shard, as do all rows with a null key. No other column affects the
    assignment, all rows are preserved, and empty input yields empty output.
    """
    slot_to_shard = pa.table(
        {
            "slot": pa.array(range(num_slots), pa.int64()),
            "shard": build_lookup_table(shards, num_slots),
        }
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(num_slots))
    lookup_df = broadcast(docs.sparkSession.createDataFrame(slot_to_shard))
    return docs.withColumn("slot", slot).drop("shard").join(lookup_df, "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Shards,
    key: str = "doc_id",
    num_slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Write a new directory with one Parquet partition ``shard=<name>`` per shard, and read it back.

    Spark splits a large shard across several tasks and files, even if the skew comes from a single key.
    """
    sharded_docs = assign_shards(docs, shards, key, num_slots)
    sharded_docs.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _slot_permutation(name: str, num_slots: int) -> Iterator[int]:
    """Yield every slot exactly once. ``num_slots`` is prime, so the stride is always coprime to it."""
    digest = int.from_bytes(hashlib.sha256(name.encode()).digest())
    offset = digest % num_slots
    stride = (digest >> 128) % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))
