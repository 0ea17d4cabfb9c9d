"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs by at most one bit. Replacing that bit with a wildcard makes the segments equal, so an
equi-join on the single-wildcard variants finds every such pair. The segments are twice as long as
the k + 1 that exact matching needs, which produces far fewer false-positive candidates.

Fingerprints are deduplicated before the search. Those that share a segment value form a cell (hash
bucket), which is split into tiles of bounded size. Each task reduces its verified edges to a
spanning forest before emitting them. Large clusters of near-duplicates avoid all-pairs comparison:
a linear-cost pass connects most of the cluster, and later passes compare only fingerprints not yet
known to be connected, until no edge can be missing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.llm.blocks import Block, block_udf, split_block
from chalkline.llm.columns import lookup_join
from chalkline.llm.components import (
    CHUNK_LINKS,
    EDGE_SCHEMA,
    find_component_roots,
    spanning_edges,
)
from chalkline.llm.screening import sparse_lookup_join
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint, checkpoint_with_metric

_HASH_SEED = 42
# Max tiles of another cell paired with each tile in the first pass; also the growth factor per pass.
_MAX_PAIRED_TILES = 4

_log = logging.getLogger(__name__)


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute a document's SimHash as a signed long: the bits set in over half its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle's words are joined
    with a space and hashed with XXH64; repeated shingles count every time. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def count_bit_votes(words: list[bytes], width: int) -> np.ndarray:
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return 2 * bit_counts - len(hashes)

    def hash_text(text: bytes) -> bytes:
        votes, words, count = 0, [], 0
        for (chunk,) in split_block([text]):
            new_words = chunk.lower().split()
            words = words[max(0, len(words) - shingle_words + 1) :] + new_words
            votes = votes + count_bit_votes(words, shingle_words)
            count = count + len(new_words)
        return np.packbits(
            (votes if count >= shingle_words else count_bit_votes(words, count)) > 0
        ).tobytes()

    def hash_block(block: Block) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(hash_text, block)), np.int64))

    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return block_udf(hash_block, "bigint")("text")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Groups are connected components, where two documents share an edge if their fingerprints differ
    by at most ``max_distance`` bits. ``component_id`` is the smallest ``doc_id`` in the component,
    and is null only if all its ids are null. Null and empty texts are matched like any other, and
    duplicate rows share a component.
    """
    return _assign_components(docs, shingle_words, max_distance).drop(
        "text_hash", "is_leader"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component, unchanged.

    Ties between different texts with the same id are broken by text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    duplicates, has_duplicate_leaders = checkpoint_with_metric(
        _assign_components(docs, shingle_words, max_distance)
        .filter("component_size > 1")
        .groupBy("doc_id", "text_hash", "is_leader")
        .count()
        .filter("NOT is_leader OR count > 1"),
        "bool_or(is_leader)",
    )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    joined, match_col = sparse_lookup_join(docs, duplicates, **join_keys)
    deduped = joined.filter(f"{match_col} IS NULL")
    if has_duplicate_leaders:
        leader_groups = joined.filter(f"{match_col}.is_leader").groupBy(match_col)
        deduped = deduped.union(
            leader_groups.agg(F.first(F.struct("*")).alias("row")).select("row.*")
        )
    return deduped.drop(match_col)


def find_fingerprint_roots(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Add a ``root`` column identifying each row's component. ``fingerprint`` must be unique."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    fingerprints, count = checkpoint_with_metric(fingerprints)
    entries = _explode_by_key(
        fingerprints, _blocking_keys(count, max_distance, tile_size)
    )
    roots, fanout = None, _MAX_PAIRED_TILES
    while True:
        tiles, max_parts = checkpoint_with_metric(
            _build_tiles(entries, tile_size), "nvl(max(parts), 0)"
        )
        tile_pairs = _pair_tiles(
            _candidate_cell_pairs(tiles, max_distance), tiles, fanout
        )
        edges = _verified_links(tile_pairs, max_distance)
        roots = find_component_roots(edges if roots is None else edges.union(roots))
        # Cells with at most `fanout` tiles have been fully compared with all their neighbours.
        hot_tiles = tiles.filter(F.col("parts") > fanout)
        if (
            max_parts <= fanout
            or _candidate_cell_pairs(hot_tiles, max_distance).isEmpty()
        ):
            break
        _log.info("Cells of up to %d tiles need another pass", max_parts)
        entries = _split_cells_by_component(hot_tiles, roots, tile_size)
        fanout = fanout * _MAX_PAIRED_TILES
    with_roots = fingerprints.join(
        roots.hint("merge"), F.expr("fingerprint = node"), "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint")).drop("node")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashes = aliased_columns(
        text_hash=F.xxhash64("text"), fingerprint=fingerprint(shingle_words)
    )
    hashed_docs = checkpoint(docs.select("doc_id", *hashes))
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        *aliased_columns(
            first="min(struct(doc_id IS NULL AS no_id, doc_id, text_hash))",
            rows="count(*)",
        )
    )
    with_roots = checkpoint(find_fingerprint_roots(fingerprints, max_distance))
    groups = with_roots.groupBy("root").agg(
        *aliased_columns(leader="min(first)", size="sum(rows)")
    )
    members = join_group_aggregate(
        with_roots.select("fingerprint", "root"), groups.filter("size > 1"), ["root"]
    )
    hashed_docs, group_col = lookup_join(
        hashed_docs, members.drop("root"), fingerprint=F.col("fingerprint")
    )
    is_leader = f"doc_id <=> {group_col}.leader.doc_id AND text_hash = {group_col}.leader.text_hash"
    return hashed_docs.selectExpr(
        f"* EXCEPT ({group_col})",
        f"nvl({group_col}.leader.doc_id, doc_id) AS component_id",
        f"nvl({group_col}.size, 1) AS component_size",
        f"{group_col} IS NULL OR {is_leader} AS is_leader",
    )


def _blocking_keys(
    count: int, max_distance: int, tile_size: int
) -> list[tuple[range, int]]:
    """Return blocking keys as pairs of a segment's bit range and the mask of all bits to match on.

    With billions of fingerprints, every segment value is frequent by chance alone. In that case the
    remaining bits are split into k + 1 blocks, at least one of which is identical in any matching
    pair, and the segment is indexed once per block.
    """

    def split_bits[T: Sequence[int]](bits: T, parts: int) -> list[T]:
        return [
            bits[len(bits) * n // parts : len(bits) * (n + 1) // parts]
            for n in range(parts)
        ]

    keys = []
    for segment in split_bits(range(64), max_distance // 2 + 1):
        other_bits = [bit for bit in range(64) if bit not in segment]
        blocks = (
            split_bits(other_bits, max_distance + 1)
            if count > tile_size << len(segment)
            else [[]]
        )
        keys += [
            (segment, sum(1 << bit for bit in (*segment, *block))) for block in blocks
        ]
    return keys


def _explode_by_key(
    fingerprints: DataFrame, keys: Sequence[tuple[range, int]]
) -> DataFrame:
    """Emit one row per fingerprint and blocking key, bucketed into a ``cell`` by masked bits."""
    cells = ", ".join(
        f"struct({index} AS segment, {segment[0]} AS low, {segment[-1]} AS high, "
        f"fingerprint & {np.uint64(mask).view(np.int64)}L AS bits, bigint(NULL) AS family)"
        for index, (segment, mask) in enumerate(keys)
    )
    return fingerprints.selectExpr("fingerprint", f"explode(array({cells})) AS cell")


def _split_cells_by_component(
    tiles: DataFrame, roots: DataFrame, tile_size: int
) -> DataFrame:
    """Explode tiles into entries, moving each cell's large components into cells of their own.

    A component with more than ``tile_size`` entries in a cell gets its root as the cell's
    ``family``. The remaining entries share a cell with a null ``family``.
    """
    base_cell = F.col("cell").withField("family", F.lit(None).cast("long"))
    entries = checkpoint(
        tiles.withColumn("cell", base_cell)
        .selectExpr("cell", "explode(members) AS fingerprint")
        .join(roots.hint("merge"), F.expr("fingerprint = node"), "left")
        .selectExpr("cell", "fingerprint", "nvl(root, fingerprint) AS root")
    )
    large_components = (
        entries.groupBy("cell", "root").count().filter(f"count > {tile_size}")
    )
    entries, match_col = lookup_join(
        entries, large_components, cell=F.col("cell"), root=F.col("root")
    )
    cell = F.col("cell").withField("family", F.col(match_col)["root"])
    return entries.select("fingerprint", cell.alias("cell"))


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Collect each cell's ``members`` into tiles, hash-partitioning large cells into ``parts``.

    Each tile also carries the bitwise AND (``in_all``) and OR (``in_any``) of its members.
    """
    large_cells = entries.groupBy("cell").count().filter(f"count > {tile_size}")
    entries, match_col = lookup_join(entries, large_cells, cell=F.col("cell"))
    parts = f"int(ceil(nvl({match_col}.count, 1) / {tile_size}))"
    part_cols = aliased_columns(
        parts=parts, part=f"int(pmod(xxhash64(fingerprint), {parts}))"
    )
    return entries.groupBy("cell", *part_cols).agg(
        *aliased_columns(
            in_all="bit_and(fingerprint)",
            in_any="bit_or(fingerprint)",
            members="collect_list(fingerprint)",
        )
    )


def _candidate_cell_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return cell pairs whose segments differ by at most one bit and that may yield a new edge.

    The wildcard is encoded as 0, so a segment is its own variant for every unset bit and needs one
    extra variant per set bit. Bits where all members of one cell differ from all members of the
    other give a lower bound on the Hamming distance, which is exact for two single-member cells.
    """
    cells = tiles.groupBy("cell", "parts").agg(
        *aliased_columns(in_all="bit_and(in_all)", in_any="bit_or(in_any)")
    )
    variants = (
        cells.selectExpr("*", "explode(sequence(cell.low - 1, cell.high)) AS wildcard")
        .filter(
            "wildcard < cell.low OR shiftrightunsigned(cell.bits, wildcard) & 1 = 1"
        )
        .selectExpr(
            *(f"{name} AS other_{name}" for name in cells.columns),
            "IF(wildcard < cell.low, cell.bits, cell.bits ^ shiftleft(1L, wildcard)) AS variant",
        )
    )
    join_condition = F.expr(
        f"""other_cell.segment = cell.segment AND variant = cell.bits
        AND (other_cell.bits != variant OR other_cell >= cell)
        AND (other_cell != cell OR in_all != in_any)
        AND (other_cell.family = cell.family) IS NOT TRUE
        AND bit_count((other_in_all & ~in_any) | (in_all & ~other_in_any)) <= {max_distance}"""
    )
    return variants.join(cells.hint("merge"), join_condition).selectExpr(
        "IF(parts >= other_parts, cell, other_cell) AS left_cell",
        "IF(parts >= other_parts, other_cell, cell) AS right_cell",
        "greatest(parts, other_parts) AS left_parts",
        "least(parts, other_parts) AS right_parts",
    )


def _pair_tiles(cell_pairs: DataFrame, tiles: DataFrame, fanout: int) -> DataFrame:
    """Pair each tile of the larger cell with up to ``fanout`` tiles of the smaller cell."""
    steps = f"least({fanout}, IF(left_cell = right_cell, right_parts DIV 2 + 1, right_parts))"
    pairs = (
        cell_pairs.selectExpr("*", "explode(sequence(0, left_parts - 1)) AS left_part")
        .selectExpr("*", f"explode(sequence(0, {steps} - 1)) AS step")
        .selectExpr("*", "int((left_part + step) % right_parts) AS right_part")
    )
    # Join the larger cell last so that its tiles distribute the comparisons across tasks.
    for side in ("right", "left"):
        side_tiles = tiles.selectExpr(
            *(f"{name} {side}_{name}" for name in ("cell", "part", "members"))
        )
        pairs = pairs.join(side_tiles.hint("merge"), [f"{side}_cell", f"{side}_part"])
    return pairs


def _verified_links(pairs: DataFrame, max_distance: int) -> DataFrame:
    def build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(spanning_edges(*np.hstack(edges))), ["node", "parent"]
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, edge_count = [], 0
        for batch in batches:
            left_tiles, right_tiles = (
                side.to_numpy(zero_copy_only=False) for side in batch.columns
            )
            for left, right in zip(left_tiles, right_tiles):
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                for left_indices, right_indices in _sparsify_adjacency(
                    distances <= max_distance
                ):
                    edges.append(np.array([left[left_indices], right[right_indices]]))
                    edge_count += len(left_indices)
                if edge_count >= CHUNK_LINKS:
                    yield build_spanning_forest(edges)
                    edges, edge_count = [], 0
        if edges:
            yield build_spanning_forest(edges)

    return pairs.select("left_members", "right_members").mapInArrow(verify, EDGE_SCHEMA)


def _sparsify_adjacency(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices of a sparse subset of edges that preserves connectivity.

    While edges outnumber nodes, emit the first edge of each row and column, then discard the
    remaining edges that would form a cycle.
    """
    height, width = adjacency.shape
    labels = np.arange(height + width, dtype=np.int32)
    while (edge_count := np.count_nonzero(adjacency)) > len(labels):
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        first_rows = adjacency[:, columns].argmax(axis=0)
        first_columns = adjacency[rows].argmax(axis=1)
        rows = np.r_[rows, first_rows]
        columns = np.r_[first_columns, columns]
        yield rows, columns
        label_map = np.arange(len(labels), dtype=np.int32)
        np.put(label_map, *spanning_edges(labels[rows], labels[height + columns]))
        labels = label_map[labels]
        adjacency = adjacency & (labels[:height, None] != labels[height:])
    if edge_count:
        yield np.divmod(np.flatnonzero(adjacency), width)
