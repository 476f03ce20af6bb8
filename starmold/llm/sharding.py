"""Even, stable placement of documents on shards through one lookup table.

Every shard has its own preference order over the slots of a prime-sized table (an offset
and a step drawn from its name). The shards take turns, each claiming its next free slot,
until the table is full. So each shard holds almost the same number of slots (in proportion
to its weight), and adding or removing a shard moves few other slots. A document's key
hashes to a slot; the table has a fixed size, so it is broadcast, and a placement is one lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the default table. Prime, so that any step visits every slot; with up to some
#: hundred shards their shares differ by under one percent.
SLOTS = 65_537


def lookup_table(shards: dict[str, int], slots: int = SLOTS) -> np.ndarray:
    """The owner of each slot, as a position in ``shards`` (name to whole weight of 1 or more)."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not shards or len(shards) > slots or min(shards.values()) < 1:
        raise ValueError("name at least one shard, at most one a slot, with weights of 1 or more")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        orders.append((offset + step * np.arange(slots, dtype=np.int64)) % slots)
    owner, turn, left = np.full(slots, -1, np.int32), [0] * len(shards), slots
    while left:
        for shard, weight in enumerate(shards.values()):
            for _ in range(min(weight, left)):
                while owner[orders[shard][turn[shard]]] >= 0:
                    turn[shard] += 1
                owner[orders[shard][turn[shard]]] = shard
                left -= 1
    return owner


def place(spark: SparkSession, rows: DataFrame, shards: dict[str, int], key_cols: list[str], slots: int = SLOTS) -> DataFrame:
    """``key_cols`` with the row's slot and shard name.

    Equal keys always share a shard. Nulls are keys of their own: a row with all keys null is
    placed too. Repeated rows are each returned. Other columns are ignored.
    """
    names = list(shards)
    owners = spark.createDataFrame([(slot, names[owner]) for slot, owner in enumerate(lookup_table(shards, slots).tolist())],
                                   "slot int, shard string")
    keyed = rows.select(*key_cols, F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(owners), "slot").select(*key_cols, "slot", "shard")
