"""Tests for virtual-slot sharding: load balancing, slot map updates, and shard output."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
import xxhash

from chalkline.llm.sharding import (
    repartition_by_shard,
    assign_shards,
    balance_slots,
    load_slot_map,
    shard_manifest,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_text
from tests.support import rows

VARIED_LENGTH_DOCS = [
    (n, make_text(n % 2500, random.Random(n % 2500).randint(1, 60)))
    for n in range(3000)
]


def compute_shard_loads(docs, slot_map):
    totals = Counter()
    for shard, text in rows(assign_shards(docs, slot_map), "shard", "text"):
        totals[shard] += len(text.encode()) + 1
    return [
        totals[shard] / totals.total() * slot_map.shards
        for shard in range(slot_map.shards)
    ]


def compute_moved_fraction(docs, old_map, new_map):
    old_rows, new_rows = (
        rows(assign_shards(docs, m), "doc_id", "shard", "text")
        for m in (old_map, new_map)
    )
    return sum(len(a[2]) for a, b in zip(old_rows, new_rows) if a != b) / sum(
        len(a[2]) for a in old_rows
    )


def test_shards_are_balanced_and_identical_texts_are_colocated(spark, tmp_path):
    docs = make_documents(
        spark, VARIED_LENGTH_DOCS + [(5000 + n, make_text("group")) for n in range(40)]
    )
    slot_map = balance_slots(docs, str(tmp_path), shards=16)
    assert compute_shard_loads(docs, slot_map) == pytest.approx([1] * 16, abs=0.005)
    assignments = set(rows(assign_shards(docs, slot_map), "text", "shard"))
    assert len(assignments) == len(dict(assignments))


def find_cross_shard_texts(docs, slot_map):
    shard_counts = Counter(
        text for text, _ in set(rows(assign_shards(docs, slot_map), "text", "shard"))
    )
    return {text for text, num_shards in shard_counts.items() if num_shards > 1}


def test_only_hot_key_is_split_across_shards(spark, tmp_path):
    hot_key_rows = [(5000 + n, make_text("hot", 30)) for n in range(1500)]
    docs = make_documents(spark, VARIED_LENGTH_DOCS + hot_key_rows)
    slot_map = balance_slots(docs, str(tmp_path), shards=16)
    assert compute_shard_loads(docs, slot_map) == pytest.approx([1] * 16, abs=0.02)
    assert load_slot_map(spark, str(tmp_path)) == slot_map
    assert find_cross_shard_texts(docs, slot_map) == {make_text("hot", 30)}
    assert not balance_slots(docs, str(tmp_path), shards=2).parted


def test_text_larger_than_a_shard_does_not_split_duplicate_groups(spark, tmp_path):
    duplicate_rows = [(n, make_text(n % 110, 40)) for n in range(550)]
    docs = make_documents(spark, [*duplicate_rows, (999, make_text("long", 3000))])
    assert (
        find_cross_shard_texts(docs, balance_slots(docs, str(tmp_path), shards=16))
        == set()
    )


def test_slot_and_shard_assignments_match_greedy_reference(spark, tmp_path):
    def hash_to_slot(text):
        return xxhash.xxh64_intdigest(text, 42) % 64

    sizes = Counter()
    for _, text in VARIED_LENGTH_DOCS[:500]:
        sizes[hash_to_slot(text)] += len(text.encode()) + 1
    shard_by_slot = {slot: slot % 5 for slot in sizes}
    shard_loads = [0] * 5
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        limit = max(sizes.total() / 5 - sizes[slot], min(shard_loads))
        eligible_shards = [shard for shard in range(5) if shard_loads[shard] <= limit]
        if shard_by_slot[slot] not in eligible_shards:
            shard_by_slot[slot] = min(
                eligible_shards,
                key=lambda n: sum(sizes[s] for s in sizes if shard_by_slot[s] == n),
            )
        shard_loads[shard_by_slot[slot]] += sizes[slot]

    docs = make_documents(spark, VARIED_LENGTH_DOCS[:500])
    assigned = assign_shards(
        docs, balance_slots(docs, str(tmp_path), shards=5, slots=64)
    )
    expected = [
        (n, hash_to_slot(text), shard_by_slot[hash_to_slot(text)])
        for n, text in VARIED_LENGTH_DOCS[:500]
    ]
    assert rows(assigned, "doc_id", "virtual_slot", "shard") == expected


def test_duplicate_rows_are_not_adjacent_after_repartitioning(spark, tmp_path):
    docs = make_documents(
        spark, VARIED_LENGTH_DOCS[:400] + VARIED_LENGTH_DOCS[:100] * 2
    )
    sharded_rows = repartition_by_shard(
        docs, balance_slots(docs, str(tmp_path), shards=2)
    ).collect()
    assert len(sharded_rows) == 600 and all(a != b for a, b in pairwise(sharded_rows))


def test_slot_map_rebalances_only_when_needed_with_little_data_movement(
    spark, tmp_path
):
    docs = make_documents(spark, VARIED_LENGTH_DOCS)
    map_dir = str(tmp_path)
    initial, unchanged, scaled_up, scaled_down = (
        balance_slots(docs, map_dir, shards) for shards in (8, 8, 9, 6)
    )
    assert [m.version for m in (initial, unchanged, scaled_up, scaled_down)] == [
        1,
        1,
        2,
        3,
    ]
    assert load_slot_map(spark, map_dir, version=1) == initial == unchanged
    assert compute_moved_fraction(docs, initial, scaled_up) == pytest.approx(
        1 / 9, abs=0.01
    )
    assert compute_moved_fraction(docs, scaled_up, scaled_down) == pytest.approx(
        3 / 9, abs=0.01
    )
    assert compute_shard_loads(docs, scaled_down) == pytest.approx([1] * 6, abs=0.005)

    skewed_docs = make_documents(
        spark, [*VARIED_LENGTH_DOCS, (9000, make_text("large", 4000))]
    )
    rebalanced = balance_slots(skewed_docs, map_dir, 6)
    assert (
        rebalanced.version == 4
        and compute_moved_fraction(docs, scaled_down, rebalanced) < 0.05
    )
    assert compute_shard_loads(skewed_docs, rebalanced) == pytest.approx(
        [1] * 6, abs=0.005
    )


def test_manifest_lists_every_row_with_contiguous_positions_per_shard(
    spark, tmp_path, spread_out
):
    records = VARIED_LENGTH_DOCS[:300] + EDGE_CASE_ROWS
    docs = make_documents(spark, records)
    manifest = shard_manifest(docs, balance_slots(docs, str(tmp_path), shards=4))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in records]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert Counter(rows(manifest, "doc_id", "size", "text_crc32")) == Counter(expected)
    positions_by_shard = defaultdict(list)
    for shard, position in rows(manifest, "shard", "position"):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_written_shards_match_slot_map_assignments(spark, tmp_path):
    docs = make_documents(spark, VARIED_LENGTH_DOCS[:200] + EDGE_CASE_ROWS)
    slot_map = balance_slots(docs, f"{tmp_path}/map", shards=3)
    written = spark.read.parquet(write_shards(docs, slot_map, f"{tmp_path}/shards"))
    assert rows(written) == rows(assign_shards(docs, slot_map))


def test_rejects_more_shards_than_slots(spark, tmp_path):
    with pytest.raises(ValueError):
        balance_slots(make_documents(spark, []), str(tmp_path), shards=9, slots=8)
