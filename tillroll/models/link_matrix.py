"""Sparse block adjacency matrix of the weighted product graph, materialized once for repeated multiplication.

Products are hashed into blocks and indexed by `slot` within each block. The edges from one block to another form a
tile, stored as one row of packed arrays. The block count scales with the edge count to keep tile size bounded. Source
values are joined to the stored tiles, and each task sums its tiles' contributions by destination.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.sizing import bounded_tasks
from tillroll.sources.scratch import LARGE_ROW_PARQUET_OPTIONS, materialize

POSITION_COLUMNS = ["block", "slot"]

_PAIRS_PER_TILE = 500_000
# Broadcast limit: 128 MB at eight bytes per product. Above this, tiles and values use a shuffle join.
_BROADCAST_PRODUCTS = 16_000_000
_TILE_SCHEMA = (
    "source long, block long, senders binary, receivers binary, weights binary"
)


class AdjacencyMatrix:
    """Undirected edges between `a` and `b`, weighted by their frequency in `pairs`, which has `pair_count` rows.

    `a` must be less than `b`. `products` must be materialized and contain each `product_key` in `pairs`
    exactly once. It may also contain other products.
    """

    def __init__(self, pairs: DataFrame, pair_count: int, products: DataFrame):
        spark = pairs.sparkSession
        self.size = products.count()
        tile_count = max(
            pair_count / _PAIRS_PER_TILE, spark.sparkContext.defaultParallelism
        )
        self._blocks = math.ceil(
            max(math.sqrt(2 * tile_count), self.size / _PAIRS_PER_TILE)
        )
        with bounded_tasks(spark, pair_count):
            blocks = products.groupBy(self._block("product_key").alias("block"))
            self._keys = materialize(
                blocks.agg(sort_array(collect_list("product_key")).alias("keys")),
                LARGE_ROW_PARQUET_OPTIONS,
            )
            tiles_by_dst = self._in_slots(self._counted(pairs)).repartitionById(
                self._blocks, col("block").cast("int")
            )
            self._tiles = materialize(tiles_by_dst, LARGE_ROW_PARQUET_OPTIONS)

    def places(self) -> DataFrame:
        """Return the `block` and `slot` of each `product_key`."""
        return self._keys.select(
            "block", posexplode("keys").alias("slot", "product_key")
        )

    def degrees(self) -> DataFrame:
        """Return partial sums of degree (`partners`) and weighted degree (`weight`) per position."""
        return _sum_by_receiver(self._tiles).select(
            *POSITION_COLUMNS, col("amount").cast("long").alias("partners"), "weight"
        )

    def flows(self, shares: DataFrame) -> DataFrame:
        """Multiply the matrix by `shares`, returning partial sums of edge `weight` and incoming `amount` per position.

        `shares` must have one row for every position, with the `share` it contributes per unit of edge weight.
        """
        sorted_shares = sort_array(collect_list(struct("slot", "share")))["share"]
        vectors = shares.groupBy(col("block").alias("source")).agg(
            sorted_shares.alias("shares")
        )
        if self.size <= _BROADCAST_PRODUCTS:
            return _sum_by_receiver(self._tiles.join(broadcast(vectors), "source"))
        return _sum_by_receiver(
            self._tiles.join(vectors.hint("shuffle_hash"), "source").repartition(
                self._blocks, "block"
            )
        )

    def _block(self, product_col: str) -> Column:
        return pmod(xxhash64(product_col), lit(self._blocks))

    def _counted(self, pairs: DataFrame) -> DataFrame:
        """Aggregate pairs into one tile per block pair, with edges in one direction and product keys as endpoints."""

        def pack_tile(tile_key: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
            arrays = {
                name: [edges[name].to_numpy().astype("<i8").tobytes()]
                for name in edges.column_names[2:]
            }
            return pa.table(
                {
                    "source": [tile_key[0].as_py()],
                    "block": [tile_key[1].as_py()],
                    **arrays,
                }
            )

        block_a = self._block("a")
        block_b = self._block("b")
        endpoints = pairs.select(
            when(block_a <= block_b, col("a")).otherwise(col("b")).alias("senders"),
            when(block_a <= block_b, col("b")).otherwise(col("a")).alias("receivers"),
        )
        src_block = self._block("senders")
        dst_block = self._block("receivers")
        partitioned = endpoints.repartition(src_block, dst_block).select(
            src_block.alias("source"), dst_block.alias("block"), "*"
        )
        edges = partitioned.groupBy(*partitioned.columns).agg(
            count("*").alias("weights")
        )
        return edges.groupBy("source", "block").applyInArrow(pack_tile, _TILE_SCHEMA)

    def _in_slots(self, tiles: DataFrame) -> DataFrame:
        """Return each tile and its transpose, with keys mapped to slots and arrays downcast to the smallest dtype."""

        def downcast_to_bytes(values: np.ndarray) -> bytes:
            return values.astype(
                f"<u{np.min_scalar_type(values.max()).itemsize}"
            ).tobytes()

        def symmetrize_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in (row for batch in batches for row in batch.to_struct_array()):
                weights = np.frombuffer(tile["weights"].as_buffer(), "<i8")
                endpoints = []
                for side, keys_col in (("source", "senders"), ("block", "receivers")):
                    block_keys = tile[f"{side}_keys"].values.to_numpy()
                    slots = np.searchsorted(
                        block_keys, np.frombuffer(tile[keys_col].as_buffer(), "<i8")
                    )
                    endpoints.append((tile[side].as_py(), downcast_to_bytes(slots)))
                for (src_block, src_slots), (dst_block, dst_slots) in (
                    endpoints,
                    endpoints[::-1],
                ):
                    row = {
                        "source": src_block,
                        "block": dst_block,
                        "senders": src_slots,
                        "receivers": dst_slots,
                    }
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                **row,
                                "weights": downcast_to_bytes(weights),
                                "links": len(weights),
                            }
                        ]
                    )

        join_hint = "broadcast" if self.size <= _BROADCAST_PRODUCTS else "shuffle_hash"
        for side in ("source", "block"):
            tiles = tiles.join(
                self._keys.toDF(side, f"{side}_keys").hint(join_hint), side
            )
        return tiles.mapInArrow(symmetrize_tiles, f"{_TILE_SCHEMA}, links long")


def _sum_by_receiver(tiles: DataFrame) -> DataFrame:
    """Sum edge weights and amounts by destination within each partition.

    An edge's amount is its weight times its source's share, or 1 if there is no `shares` column.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            buffers = (
                tile[name].as_buffer() for name in ("senders", "receivers", "weights")
            )
            src_slots, dst_slots, weights = (
                np.frombuffer(buf, f"<u{buf.size // tile['links'].as_py()}")
                for buf in buffers
            )
            block, dst_slots, weights = (
                tile["block"].as_py(),
                dst_slots.astype(np.intp),
                weights.astype(float),
            )
            amounts = (
                tile["shares"].values.to_numpy().take(src_slots) * weights
                if "shares" in tile
                else None
            )
            previous_totals = totals.get(block, np.zeros((2, 0)))
            totals[block] = np.stack(
                [
                    np.bincount(dst_slots, values, previous_totals.shape[1])
                    for values in (weights, amounts)
                ]
            )
            totals[block][:, : previous_totals.shape[1]] += previous_totals
        for block, (weights, amounts) in totals.items():
            slots = np.flatnonzero(weights).astype(np.int32)
            columns = [
                np.full(len(slots), block, np.int64),
                slots,
                weights[slots].astype(np.int64),
                amounts[slots],
            ]
            yield pa.record_batch(columns, ["block", "slot", "weight", "amount"])

    return tiles.mapInArrow(
        sum_partition, "block long, slot int, weight long, amount double"
    )
