"""A weighted graph partitioned into bounded-size blocks, for iterative algorithms that read neighbour values.

Node IDs are non-negative integers, and a node is owned by the ``block`` numbered ``node % block_count``. Its incoming
links stay in that block. Only values are shuffled, packed into messages: rows of equal-length arrays keyed by the
destination ``block``, because shuffle cost depends far more on row count than on bytes.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    sequence,
    when,
)

from pitchfeed.operators.links import find_hubs
from pitchfeed.workspace import cached

Arrays = dict[str, np.ndarray]
# Below this many links, a single task is faster than the shuffles needed to split the work.
_MIN_BLOCK_LINKS = 250_000
_TOTALS_SCHEMA = "block int, sender int, key array<bigint>, total array<bigint>"

# Serialize the helpers with the tasks, so executors need NumPy and PyArrow but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LinkBlocks(NamedTuple):
    """A block-partitioned graph.

    ``hubs`` are nodes with more links than the average block. A link to a hub is stored in its source node's block.
    """

    blocks: DataFrame
    requests: DataFrame
    block_count: int
    hubs: list[int]

    def sent_home(self, values: DataFrame) -> DataFrame:
        """Pack rows of a ``node`` and its values into messages for the blocks that own the nodes."""
        block_count = self.block_count

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pack_messages(batch, batch["node"].to_numpy() % block_count)

        array_fields = [f"{name} array<{dtype}>" for name, dtype in values.dtypes]
        return values.mapInArrow(pack_batches, ", ".join(["block int", *array_fields]))

    def group_totals(
        self, messages: DataFrame, group_col: str, value_col: str
    ) -> DataFrame:
        """Return ``key, total`` messages giving each block the global sum of ``value_col`` for each of its groups."""
        block_count = self.block_count

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, keys, values in zip(*batch.columns):
                    key, _, total = _sum_by_key(
                        keys.values.to_numpy(), values.values.to_numpy()
                    )
                    yield pack_messages(
                        pa.record_batch({"key": key, "total": total}),
                        key % block_count,
                        sender=block,
                    )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            keys = _flatten_to_numpy(partial_sums["key"])
            _, group_indices, total = _sum_by_key(
                keys, _flatten_to_numpy(partial_sums["total"])
            )
            return _build_replies(
                partial_sums, {"key": keys, "total": total[group_indices]}
            )

        partial_sums = messages.select("block", group_col, value_col).mapInArrow(
            compute_partial_sums, _TOTALS_SCHEMA
        )
        return (
            _group_by_block(partial_sums, block_count)
            .applyInArrow(merge_partial_sums, _TOTALS_SCHEMA)
            .drop("sender")
        )

    def visit(
        self,
        messages: DataFrame,
        group_col: str,
        totals: DataFrame,
        visitor: Callable[[Arrays, np.ndarray, np.ndarray], pa.RecordBatch],
        schema: str,
        **derived_columns: Column,
    ) -> DataFrame:
        """Apply ``visitor(block, groups, totals)`` to each block, passing the group and group total of each endpoint.

        A block contains the ``node`` and ``volume`` of its own nodes and all hubs, their ``position`` in the endpoint
        array, and the ``derived_columns`` computed from their ``name`` array. Each link has a ``src`` index into the
        endpoints, a ``dst`` index into the nodes, and a ``weight``.
        """

        def answer_requests(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            groups = _flatten_to_numpy(lookup[group_col])
            total = _flatten_to_numpy(lookup["total"])[
                _find_key_indices(groups, _flatten_to_numpy(lookup["key"]))
            ]
            node_indices = _find_key_indices(
                _flatten_to_numpy(requests["key"]), _flatten_to_numpy(lookup["node"])
            )
            return _build_replies(
                requests, {"key": groups[node_indices], "total": total[node_indices]}
            )

        def visit_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            arrays = {
                name: _flatten_to_numpy(block[name])
                for name in block.column_names
                if name != "block"
            }
            replies = replies.sort_by("sender")
            return pa.table(
                visitor(
                    arrays,
                    _flatten_to_numpy(replies["key"]),
                    _flatten_to_numpy(replies["total"]),
                )
            )

        lookup = messages.select("block", "node", group_col).unionByName(
            totals, allowMissingColumns=True
        )
        cogrouped = self.requests.groupBy("block").cogroup(
            _group_by_block(lookup, self.block_count)
        )
        replies = cogrouped.applyInArrow(answer_requests, _TOTALS_SCHEMA)
        blocks = self.blocks.withColumns(derived_columns).drop("name", "ends")
        return (
            blocks.groupBy("block")
            .cogroup(_group_by_block(replies, self.block_count))
            .applyInArrow(visit_block, schema)
        )


@contextmanager
def in_blocks(
    nodes: DataFrame, links: DataFrame, link_count: int, links_per_block: int
) -> Iterator[LinkBlocks]:
    """Partition ``node, volume, name`` rows and their ``src, dst, weight`` links into cached blocks.

    ``links`` must be non-empty and include both directions of each link. Both inputs should be materialized, because
    blocks are recomputed from them if an executor is lost.
    """
    parallelism = min(
        links.sparkSession.sparkContext.defaultParallelism,
        link_count // _MIN_BLOCK_LINKS + 1,
    )
    block_count = parallelism * math.ceil(link_count / (parallelism * links_per_block))
    hubs = find_hubs(links, link_count / block_count) if block_count > 1 else []

    def build_block(members: pa.Table, incoming: pa.Table) -> pa.Table:
        """Pack a block into one row, ordering endpoints by owning block to match the order of the replies."""
        members, incoming = members.sort_by("node"), incoming.take(
            np.argsort(incoming["dst"].to_numpy())
        )
        endpoints, inverse = np.unique(
            np.append(members["node"].to_numpy(), incoming["src"].to_numpy()),
            return_inverse=True,
        )
        block_order = np.argsort(endpoints % block_count, kind="stable")
        position, src = np.split(
            np.argsort(block_order).astype(np.int32)[inverse], [len(members)]
        )
        dst = np.searchsorted(
            members["node"].to_numpy(), incoming["dst"].to_numpy()
        ).astype(np.int32)
        arrays = {
            name: members[name].combine_chunks() for name in ("node", "volume", "name")
        }
        arrays |= {
            "position": position,
            "ends": endpoints[block_order],
            "src": src,
            "dst": dst,
        }
        arrays |= {"weight": incoming["weight"].to_numpy().astype(np.int64)}
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table({"block": members["block"][:1]} | list_columns)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, endpoints in zip(*batch.columns):
                yield pack_messages(
                    pa.record_batch({"key": endpoints.values}),
                    endpoints.values.to_numpy() % block_count,
                    block,
                )

    def partition_and_sort(rows: DataFrame) -> DataFrame:
        return _repartition_by_block(rows, block_count).sortWithinPartitions("block")

    owner_block = array((col("node") % block_count).cast("int"))
    target_blocks = when(
        col("node").isin(hubs), sequence(lit(0), lit(block_count - 1))
    ).otherwise(owner_block)
    partition_key = when(col("dst").isin(hubs), col("src")).otherwise(col("dst"))
    members = _group_by_block(
        nodes.withColumn("block", explode(target_blocks)), block_count
    )
    incoming = _group_by_block(
        links.withColumn("block", (partition_key % block_count).cast("int")),
        block_count,
    )
    schema = (
        f"block int, node array<bigint>, volume array<bigint>, name array<{dict(nodes.dtypes)['name']}>, "
        "position array<int>, ends array<bigint>, src array<int>, dst array<int>, weight array<bigint>"
    )
    with cached(
        partition_and_sort(members.cogroup(incoming).applyInArrow(build_block, schema))
    ) as blocks:
        requests = blocks.select("block", "ends").mapInArrow(
            build_requests, "block int, sender int, key array<bigint>"
        )
        with cached(partition_and_sort(requests)) as requests:
            yield LinkBlocks(blocks, requests, block_count, hubs)


def explode_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Explode the given array columns of the messages into one row per element."""
    return messages.select(inline(arrays_zip(*columns)))


def pack_messages(
    rows: pa.RecordBatch, targets: np.ndarray, sender: pa.Scalar | None = None
) -> pa.RecordBatch:
    """Pack ``rows`` into one message per destination block in ``targets``, preserving row order in each message."""
    blocks, sizes = np.unique(targets.astype(np.int32), return_counts=True)
    offsets, rows = pa.array(np.append(0, sizes.cumsum()), pa.int32()), rows.take(
        np.argsort(targets, kind="stable")
    )
    header = (
        {"block": blocks}
        if sender is None
        else {"block": blocks, "sender": pa.repeat(sender, len(blocks))}
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, rows[name])
        for name in rows.column_names
    }
    return pa.record_batch(header | list_columns)


def _build_replies(messages: pa.Table, values: Arrays) -> pa.Table:
    """Build replies to the senders of ``messages``. Each array in ``values`` has one element per ``key``."""
    offsets = pa.array(
        np.append(
            0, messages["key"].combine_chunks().value_lengths().to_numpy().cumsum()
        ),
        pa.int32(),
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in values.items()
    }
    return pa.table(
        {"block": messages["sender"], "sender": messages["block"]} | list_columns
    )


def _repartition_by_block(rows: DataFrame, block_count: int) -> DataFrame:
    """Repartition to one partition per block. A single block is coalesced to avoid a shuffle."""
    return (
        rows.repartitionById(block_count, "block")
        if block_count > 1
        else rows.coalesce(1)
    )


def _group_by_block(rows: DataFrame, block_count: int) -> GroupedData:
    return _repartition_by_block(rows, block_count).groupBy("block")


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _find_key_indices(lookup_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return order[np.searchsorted(keys[order], lookup_keys)]


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the sum of values per distinct key."""
    distinct_keys, group_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros_like(distinct_keys)
    np.add.at(sums, group_indices, values)
    return distinct_keys, group_indices, sums
