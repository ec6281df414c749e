"""Batched exchange of hashes between document shards and buckets, for workloads with one entry per word.

One Spark row per word would be several times the size of the text. Instead, each shard deduplicates its entries
and sends each bucket a single packet: a row with ``sender``, ``receiver`` and one array per field. A bucket
therefore receives a hash at most once per shard, regardless of its frequency.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns
from starloom.operators.joins import find_hot_keys
from starloom.scratch import checkpoint
from starloom.session import get_shuffle_partitions

# Estimated per-row overhead in a task, in addition to the text.
_ROW_BYTES = 64


def packet_schema(**fields: str) -> str:
    """Build the DDL schema for packets whose entries have the given field names and types."""
    return ", ".join(
        [
            "sender int",
            "receiver int",
            *[f"{name} array<{dtype}>" for name, dtype in fields.items()],
        ]
    )


def to_packets(sender: int, receivers: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Group entries into one packet per receiver."""
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(np.diff(receivers[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    header = {
        "sender": np.full(len(starts), sender, np.int32),
        "receiver": receivers[order[starts]].astype(np.int32),
    }
    return pa.table(
        header
        | {
            name: pa.ListArray.from_arrays(offsets, field[order])
            for name, field in fields.items()
        }
    )


def from_packets(packets: pa.Table, *fields: str) -> list[np.ndarray]:
    """Flatten packets into per-entry arrays: the senders, followed by the requested fields."""
    senders = np.repeat(
        packets["sender"].to_numpy(),
        pc.list_value_length(packets[fields[0]]).to_numpy(),
    )
    return [senders, *[pc.list_flatten(packets[name]).to_numpy() for name in fields]]


def apply_per_bucket(
    packets: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group packets by receiving bucket and apply ``func(bucket, packets)`` to each group."""
    return packets.groupBy("receiver").applyInArrow(
        lambda key, received: func(key[0].as_py(), received), schema
    )


class Shards:
    """Hash-partitions documents by id and text into ``count`` shards of about ``shard_bytes`` each.

    Duplicate texts with different ids are spread across shards. Rows with the same id and text hash to the same
    shard, so a shard skewed by such rows is salted into several pieces, each receiving all of the shard's packets.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        total_bytes = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        self.count = max(
            get_shuffle_partitions(docs.sparkSession), total_bytes // shard_bytes + 1
        )
        doc_hash = F.xxhash64("doc_id", "text")
        self._shard = F.pmod(doc_hash, self.count).cast("int")
        hot_keys = find_hot_keys(
            docs.select(self._shard.alias("shard"), doc_hash.alias("identity"))
        )
        self._pieces = checkpoint(
            hot_keys.groupBy("shard").agg(F.sum("pieces").cast("int").alias("pieces"))
        )

    def apply(
        self,
        docs: DataFrame,
        func: Callable,
        schema: str,
        packets: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func(shard, rows)`` or ``func(shard, rows, packets)`` to each shard of ``docs``.

        ``rows`` is an Arrow struct array containing all columns of ``docs``.
        """
        sharded_docs = self._with_pieces(pack_columns(docs, shard=self._shard))
        grouped_docs = sharded_docs.selectExpr(
            "shard", "spark_partition_id() % pieces AS piece", "row"
        ).groupBy("shard", "piece")
        if packets is None:
            return grouped_docs.applyInArrow(
                lambda key, table: func(key[0].as_py(), table["row"].combine_chunks()),
                schema,
            )
        sharded_packets = self._with_pieces(
            packets.withColumnRenamed("receiver", "shard")
        )
        replicated_packets = sharded_packets.withColumn(
            "piece", F.expr("explode(sequence(0, pieces - 1))")
        ).drop("pieces")
        return grouped_docs.cogroup(
            replicated_packets.groupBy("shard", "piece")
        ).applyInArrow(
            lambda key, table, received: func(
                key[0].as_py(), table["row"].combine_chunks(), received
            ),
            schema,
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        # There are fewer hot keys than shuffle partitions, which bounds the size of this broadcast.
        return df.join(F.broadcast(self._pieces), "shard", "left").fillna(1, ["pieces"])
