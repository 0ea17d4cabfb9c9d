"""Size-balanced sharding using a fixed set of virtual slots.

Each document hashes to one of a few thousand slots, and a small persisted map assigns each slot to
a shard. When the corpus or shard count changes, the map is rebalanced and saved as a new version,
and only documents in reassigned slots have to move.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.columns import lookup_join, unused_column_name, text_or_empty
from chalkline.operators.ordered import global_index, over
from chalkline.runtime import checkpoint
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.tables import literal_table

MAX_SLOTS = 1 << 16

_MAP_SCHEMA = {
    "virtual_slot": "int",
    "shard": "int",
    "parted": "array<bigint>",
    "shards": "int",
}


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard. Version 0 means the map has not been saved yet.

    Documents are hashed by text, so duplicates share a slot. ``parted`` holds the hashes of the few
    skewed texts whose duplicates alone exceed a shard's capacity; these are salted with ``doc_id``.
    """

    shards: int
    owners: tuple[int, ...]
    parted: frozenset[int] = frozenset()
    version: int = 0

    def virtual_slot(self) -> Column:
        """Return the expression for a document's virtual slot."""
        key = F.xxhash64(text_or_empty())
        if self.parted:
            key = F.when(
                key.isin(sorted(self.parted)), F.xxhash64(key, "doc_id")
            ).otherwise(key)
        return F.pmod(key, F.lit(len(self.owners))).cast("int")

    def rebalanced(self, slot_sizes: np.ndarray, shards: int) -> SlotMap:
        """Return a copy rebalanced for the given slot sizes (in bytes) and shard count.

        Slots are assigned greedily, largest first. A slot stays on its current shard if it fits,
        and otherwise moves to the shard with the lowest projected load among those with capacity.
        Ties are broken by the lowest slot and shard index.
        """
        owners = np.array(self.owners)
        projected_loads = np.bincount(owners, slot_sizes, minlength=shards)
        loads = np.zeros(shards)
        target_load = slot_sizes.sum() / shards
        for slot in np.argsort(-slot_sizes, kind="stable")[
            : np.count_nonzero(slot_sizes)
        ]:
            has_capacity = (loads + slot_sizes[slot] <= target_load) | (
                loads == loads.min()
            )
            if owners[slot] >= shards or not has_capacity[owners[slot]]:
                projected_loads[owners[slot]] -= slot_sizes[slot]
                owners[slot] = np.where(
                    has_capacity, projected_loads[:shards], np.inf
                ).argmin()
                projected_loads[owners[slot]] += slot_sizes[slot]
            loads[owners[slot]] += slot_sizes[slot]
        return replace(self, shards=shards, owners=tuple((owners % shards).tolist()))


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def balance_slots(
    docs: DataFrame,
    map_folder: str,
    shards: int,
    slots: int = 4_096,
    tolerance: float = 0.02,
) -> SlotMap:
    """Create or rebalance the slot map in ``map_folder`` for these documents and return it.

    The saved map is reused if its shard count matches and no shard exceeds the mean size by more
    than ``tolerance``. Otherwise it is rebalanced and saved as the next version. The first version
    fixes the slot count. Duplicate texts share a shard unless they alone exceed its capacity, and
    rows with the same id and text always share one. A single text larger than a shard is not
    split, so its shard stays oversized.
    """
    spark = docs.sparkSession
    current = load_slot_map(spark, map_folder)
    slots = len(current.owners) if current else slots
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"Need 1 <= shards <= slots <= {MAX_SLOTS}, not {shards} and {slots}"
        )
    current = current or SlotMap(shards, tuple(slot % shards for slot in range(slots)))
    sizes = _slot_sizes(docs, current)
    max_shard_bytes = float((1 + tolerance) * sizes.sum() / shards)
    is_balanced = np.bincount(current.owners, sizes).max() <= max_shard_bytes
    if current.version and current.shards == shards and is_balanced:
        return current
    updated = current
    if current.parted or sizes.max() > max_shard_bytes:
        updated = replace(current, parted=_find_oversized_groups(docs, max_shard_bytes))
        sizes = sizes if updated == current else _slot_sizes(docs, updated)
    updated = updated.rebalanced(sizes, shards)
    return (
        current
        if current.version and updated == current
        else _save_slot_map(spark, updated, map_folder)
    )


def load_slot_map(
    spark: SparkSession, map_folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a version of the slot map (the latest by default), or return None if it is missing."""
    versions = VersionedFolder(spark, map_folder).versions()
    matches = [entry for entry in versions if version in (None, entry.number)]
    if not matches:
        return None
    slots = (
        spark.read.parquet(matches[-1].path)
        .toArrow()
        .sort_by("virtual_slot")
        .to_pydict()
    )
    salted_hashes = frozenset().union(*slots.get("parted", ()))
    return SlotMap(
        slots["shards"][0], tuple(slots["shard"]), salted_hashes, matches[-1].number
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle."""
    shard_by_slot = F.split(F.lit(",".join(map(str, slot_map.owners))), ",").cast(
        "array<int>"
    )
    with_slot = docs.withColumn("virtual_slot", slot_map.virtual_slot())
    return with_slot.withColumn("shard", shard_by_slot[F.col("virtual_slot")])


def repartition_by_shard(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Assign shards, range-partition each across many partitions, and space out duplicates.

    Each partition covers a contiguous range of the manifest. Within it, first occurrences come
    first, then second occurrences, and so on, so a model does not see the same text twice in a row.
    """
    crc_col = unused_column_name(docs)
    sort_cols = ["shard", "virtual_slot", "doc_id", crc_col]
    assigned = assign_shards(docs, slot_map).withColumn(
        crc_col, F.crc32(text_or_empty())
    )
    rank_col = unused_column_name(assigned)
    ranked = assigned.repartitionByRange(*sort_cols).withColumn(
        rank_col, F.expr(f"row_number() {over(sort_cols, [crc_col])}")
    )
    return ranked.sortWithinPartitions("shard", rank_col, *sort_cols[1:]).drop(
        crc_col, rank_col
    )


def write_shard_folders(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, keeping the output readable even if it has no rows."""
    sharded_docs.write.partitionBy("shard").parquet(path)
    if not VersionedFolder(sharded_docs.sparkSession, path).matching(f"{path}/shard=*"):
        sharded_docs.limit(0).write.mode("append").parquet(path)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> str:
    """Publish the documents as Parquet partitioned by shard and return the output path."""
    folder = VersionedFolder(docs.sparkSession, path)
    with folder.publish(f"map{slot_map.version}") as staging:
        write_shard_folders(repartition_by_shard(docs, slot_map), staging)
    return folder.current()


def shard_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Build a manifest with one entry per input row.

    Columns are ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.
    Positions are zero-based and contiguous within each shard; duplicate rows get consecutive ones.
    """
    entries = assign_shards(docs, slot_map).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "virtual_slot",
        "shard",
        F.monotonically_increasing_id().alias("tie"),
    )
    sort_cols = ["shard", "virtual_slot", "doc_id", "text_crc32", "tie"]
    indexed, _ = global_index(checkpoint(entries), sort_cols, "place")
    shard_starts = indexed.groupBy("shard").agg(F.min("place").alias("place"))
    indexed, start_col = lookup_join(indexed, shard_starts, shard=F.col("shard"))
    return indexed.selectExpr(
        f"* EXCEPT (tie, place, {start_col})", f"place - {start_col}.place position"
    )


def _slot_sizes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    sizes = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in (
        docs.groupBy(slot_map.virtual_slot()).agg(F.sum(stored_size())).collect()
    ):
        sizes[slot] = size
    return sizes


def _find_oversized_groups(docs: DataFrame, max_shard_bytes: float) -> frozenset[int]:
    """Return hashes of texts that span several ids and overflow a shard (at most one per shard)."""
    groups = docs.groupBy(F.xxhash64(text_or_empty())).agg(
        (
            (F.sum(stored_size()) > max_shard_bytes)
            & (F.min("doc_id") != F.max("doc_id"))
        ).alias("is_oversized")
    )
    return frozenset(
        text_hash for text_hash, _ in groups.filter("is_oversized").collect()
    )


def _save_slot_map(spark: SparkSession, slot_map: SlotMap, map_folder: str) -> SlotMap:
    entries = [
        dict(zip(_MAP_SCHEMA, (slot, shard, [], slot_map.shards)))
        for slot, shard in enumerate(slot_map.owners)
    ]
    for text_hash in sorted(slot_map.parted):
        entries[text_hash % len(entries)]["parted"].append(text_hash)
    folder = VersionedFolder(spark, map_folder)
    with folder.publish(f"{slot_map.shards}-shards") as staging:
        literal_table(spark, entries, _MAP_SCHEMA).write.parquet(staging)
    return replace(slot_map, version=folder.versions()[-1].number)
