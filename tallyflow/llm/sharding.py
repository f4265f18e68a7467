"""Shard a corpus and reshard it with minimal data movement.

A shard is a list of Parquet files recorded in a manifest. Rows are clustered by a hash of their
text. A *block* is a narrow hash range within one shard, so identical texts are colocated and move
together. Resharding solves a minimum-cost flow from the current sizes to the new capacities, fills
each transfer with blocks from the end of the source shard, and rewrites only the files that lose a
block. The new manifest references all other files in place. Nothing is deleted, so the old manifest
remains valid.

A document's size is the UTF-8 byte length of its text plus 1, so null text has size 1. Duplicate
rows are preserved. A group of identical texts is split only if the shards cannot otherwise be
balanced, and a single text is never split, regardless of length. Ids may be null. Empty input
produces empty shards. All columns are stored, but any named ``shard`` or ``slot`` are replaced on
read.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyflow.llm.batches import create_local_df
from tallyflow.llm.documents import text_or_empty, row_struct
from tallyflow.llm.flow import DistanceFunction, any_move_costs_one, min_cost_transfers
from tallyflow.session import IntSetting, get_parallelism
from tallyflow.sources.files import HadoopPath

# Maximum blocks across all shards. Only block sizes and file names are collected to the driver.
MAX_BLOCKS = IntSetting("spark.tallyflow.llm.maxBlocks", 65_536)
_MANIFEST_FILE = "manifest.json"


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class Block:
    """The rows in one hash range of a shard whose slots are in ``[low, high)``."""

    shard: int
    number: int
    size: int
    low: int
    high: int

    def split(self, target_bytes: int) -> tuple[Block, Block] | None:
        """Split into a head and a tail of about ``target_bytes``; return None if either is empty."""
        num_rows = self.high - self.low
        tail_rows = round(target_bytes / self.size * num_rows)
        if not 0 < tail_rows < num_rows:
            return None
        tail_size = self.size * tail_rows // num_rows
        split_slot = self.high - tail_rows
        return replace(self, size=self.size - tail_size, high=split_slot), replace(
            self, size=tail_size, low=split_slot
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus. Each shard is the concatenation of its ``files``, in the listed order."""

    spark: SparkSession
    count: int
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardedCorpus:
        manifest = json.loads(
            HadoopPath(spark, f"{folder}/{_MANIFEST_FILE}").read_text()
        )
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(
            spark, manifest["count"], StructType.fromJson(manifest["schema"]), files
        )

    def read(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, a contiguous 0-based index per shard."""
        names = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        data_columns = (col("row")[name].alias(name) for name in names)
        return self._rows(self.files).select(*data_columns, "shard", "slot")

    def _rows(self, files: Sequence[ShardFile]) -> DataFrame:
        first_slots, row_counts = [], defaultdict(int)
        for file in self.files:
            first_slots.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        manifest = create_local_df(
            self.spark, first_slots, "uri string, shard int, first_slot long"
        )
        stored_df = self.spark.read.schema(self.schema).parquet(
            *(unquote(f.uri) for f in files)
        )
        metadata = stored_df.metadataColumn("_metadata")
        rows = stored_df.select(
            row_struct(),
            document_size(),
            _text_hash(),
            metadata.file_path,
            metadata.row_index,
        ).toDF("row", "size", "hash", "uri", "row_index")
        slot = col("first_slot") + col("row_index")
        return rows.join(broadcast(manifest), "uri").withColumn("slot", slot)

    def _saved_in(self, folder: str) -> ShardedCorpus:
        manifest = {
            "count": self.count,
            "schema": self.schema.jsonValue(),
            "files": self.files,
        }
        HadoopPath(self.spark, f"{folder}/{_MANIFEST_FILE}").create_text(
            json.dumps(manifest)
        )
        return self


def document_size() -> Column:
    return (octet_length(text_or_empty()).cast("long") + 1).alias("size")


def write_shards(docs: DataFrame, num_shards: int, folder: str) -> ShardedCorpus:
    """Write hash-partitioned shards to a new ``folder``; use :func:`reshard` to balance them."""
    spark = docs.sparkSession
    rows = docs.select(row_struct(), "doc_id", _text_hash())
    sort_keys = ("shard", "hash", "doc_id")
    rows = rows.withColumn("shard", (col("hash") % num_shards).cast("int"))
    sorted_df = rows.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return ShardedCorpus(
        spark, num_shards, docs.schema, _write_shard_files(sorted_df, folder)
    )._saved_in(folder)


def reshard(
    corpus: ShardedCorpus,
    weights: Sequence[int],
    folder: str,
    distance: DistanceFunction = any_move_costs_one,
) -> ShardedCorpus:
    """Reshard into a new ``folder``, with one shard per weight and byte sizes in proportion.

    New shard ``i`` corresponds to existing shard ``i``. Existing shards with no weight or a weight
    of 0 are drained. Sizes are as exact as possible without splitting documents. The manifest is
    written last, so a failed run commits nothing.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    blocks_per_shard = max(MAX_BLOCKS.of(corpus.spark) // corpus.count, 1)
    block_number = shiftright(shiftright("hash", 32) * blocks_per_shard, 31).alias(
        "number"
    )
    grouped = corpus._rows(corpus.files).groupBy("shard", block_number)
    block_stats = grouped.agg(F.sum("size"), F.min("slot"), F.max("slot") + 1).collect()
    moves = plan_moves([Block(*row) for row in sorted(block_stats)], weights, distance)

    moves_df = create_local_df(
        corpus.spark,
        (
            (block.shard, block.number, block.low, block.high, target)
            for block, target in moves
        ),
        "donor int, block long, low long, high long, target int",
    )
    join_conditions = [col("shard") == col("donor"), block_number == col("block")]
    join_conditions.append(col("slot").between(col("low"), col("high") - 1))
    moved_df = corpus._rows(corpus.files).join(broadcast(moves_df), join_conditions)
    affected_uris = {row.uri for row in moved_df.select("uri").distinct().collect()}

    files = tuple(file for file in corpus.files if file.uri not in affected_uris)
    if affected_uris:
        rows = corpus._rows(
            [file for file in corpus.files if file.uri in affected_uris]
        )
        reassigned_df = rows.join(broadcast(moves_df), join_conditions, "left")
        reassigned_df = reassigned_df.withColumn("shard", coalesce("target", "shard"))
        files += _write_shard_files(
            reassigned_df.sortWithinPartitions("shard", "hash", "slot"), folder
        )
    return ShardedCorpus(corpus.spark, len(weights), corpus.schema, files)._saved_in(
        folder
    )


def plan_moves(
    blocks: Sequence[Block],
    weights: Sequence[int],
    distance: DistanceFunction = any_move_costs_one,
) -> list[tuple[Block, int]]:
    """Return a ``(block, target shard)`` pair for each block that must move."""
    shard_blocks: dict[int, list[Block]] = defaultdict(list)
    for block in blocks:
        shard_blocks[block.shard].append(block)
    num_shards = max(len(weights), max(shard_blocks, default=0) + 1)
    sizes = [
        sum(block.size for block in shard_blocks[shard]) for shard in range(num_shards)
    ]
    weights = [*weights, *[0] * (num_shards - len(weights))]
    total_size = sum(sizes)
    total_weight = sum(weights)
    bounds = [
        total_size * cum_weight // total_weight
        for cum_weight in itertools.accumulate(weights, initial=0)
    ]
    capacities = [high - low for low, high in itertools.pairwise(bounds)]

    # Moving whole blocks causes a rounding error, which carries over to the target's next transfer.
    median_block_size = (
        sorted(block.size for block in blocks)[len(blocks) // 2] if blocks else 0
    )
    tolerance = min(median_block_size // 2, max(capacities) // 200)
    carryover = [0] * num_shards
    transfers = min_cost_transfers(sizes, capacities, distance)
    for (source, target), amount in sorted(transfers.items()):
        if source != target:
            moved = _take_blocks(
                shard_blocks[source], amount + carryover[target], tolerance
            )
            carryover[target] += amount - sum(block.size for block in moved)
            shard_blocks[target][:0] = moved
    _rebalance(shard_blocks, capacities, weights, 2 * tolerance)
    return [
        (block, shard)
        for shard, assigned in shard_blocks.items()
        for block in assigned
        if block.shard != shard
    ]


def _take_blocks(blocks: list[Block], bytes_needed: int, tolerance: int) -> list[Block]:
    """Remove and return blocks totalling ``bytes_needed``, within ``tolerance``, from a shard's end.

    Oversized blocks are skipped, and one is split only if the other blocks are not enough.
    """
    selected, skipped = [], []
    while blocks and bytes_needed > tolerance:
        block = blocks.pop()
        if block.size <= bytes_needed + tolerance:
            selected.append(block)
            bytes_needed -= block.size
        else:
            skipped.append(block)
    if skipped and bytes_needed > tolerance:
        largest_idx = max(
            range(len(skipped)), key=lambda i: skipped[i].high - skipped[i].low
        )
        if parts := skipped[largest_idx].split(bytes_needed):
            skipped[largest_idx] = parts[0]
            selected.append(parts[1])
    blocks += reversed(skipped)
    return selected


def _rebalance(
    shard_blocks: Mapping[int, list[Block]],
    capacities: list[int],
    weights: list[int],
    tolerance: int,
) -> None:
    """Move blocks that rounding left in zero-weight or overfull shards to those with most free space."""
    free_bytes = [
        capacity - sum(block.size for block in shard_blocks[i])
        for i, capacity in enumerate(capacities)
    ]
    active_shards = [shard for shard, weight in enumerate(weights) if weight]
    for source in sorted(
        range(len(free_bytes)),
        key=lambda shard: (weights[shard] > 0, free_bytes[shard]),
    ):
        for block_idx in reversed(range(len(shard_blocks[source]))):
            if weights[source] and free_bytes[source] >= -tolerance:
                break
            target = max(active_shards, key=free_bytes.__getitem__)
            size = shard_blocks[source][block_idx].size
            if not weights[source] or size < free_bytes[target] - free_bytes[source]:
                shard_blocks[target].append(shard_blocks[source].pop(block_idx))
                free_bytes[source] += size
                free_bytes[target] -= size


def _text_hash() -> Column:
    return shiftrightunsigned(xxhash64(text_or_empty()), 1).alias("hash")


def _write_shard_files(rows: DataFrame, folder: str) -> tuple[ShardFile, ...]:
    """Write the ``row`` structs to one file per task and ``shard``, and return the written files."""
    # The random suffix keeps the partition column from colliding with a corpus column.
    partition_col = f"shard_{uuid.uuid4().hex[:8]}"
    rows.select("row.*", col("shard").alias(partition_col)).write.parquet(
        f"{folder}/files", None, partition_col
    )
    written_df = rows.sparkSession.read.schema(
        f"text string, {partition_col} int"
    ).parquet(f"{folder}/files")
    files = written_df.groupBy(partition_col, "_metadata.file_path").count().collect()
    return tuple(sorted(ShardFile(*file) for file in files))
