"""Test the FM-index and benchmark overlap detection against brute-force references."""

import random

import numpy as np
import pytest

from chalkline.llm import decontamination
from chalkline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlap,
    remove_spans,
)
from chalkline.llm.fm_index import SEPARATOR, FmIndex
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    measure_peak_bytes,
    make_text,
    table,
    make_documents_from_texts,
)
from tests.support import rows


@pytest.mark.parametrize("seed", range(12))
def test_fm_index_locates_all_phrase_occurrences(seed):
    rng = np.random.default_rng(seed)
    alphabet_size = rng.choice([1, 2, 5, 300])
    sample_rate = rng.choice([1, 4, 32])
    parts = [
        rng.integers(1, alphabet_size + 1, rng.integers(90)).tolist() for _ in range(5)
    ]
    sequence = [symbol for part in parts + parts[:2] for symbol in (*part, SEPARATOR)]
    index = FmIndex(np.array(sequence), sample_rate)

    starts = rng.integers(len(sequence) - 6, size=80)
    ends = starts + rng.integers(1, 7, 80)
    for start, end, low, high in zip(
        starts, ends, *index.search(np.array(sequence), starts, ends)
    ):
        phrase = sequence[start:end]
        offsets = [
            i for i in range(len(sequence)) if sequence[i : i + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == (
            [] if SEPARATOR in phrase else offsets
        )


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(window_words=5), OverlapRule(5, shard_bytes=700, benchmark_bytes=300)],
)
def test_overlap_matches_brute_force_regardless_of_chunking(spark, rule, spread_out):
    rng = random.Random(0)

    def make_random_text(word_count):
        tokens = rng.choices(["a", "B", "b", "É", "é", "c3", "😀"], k=word_count)
        return "".join(
            token + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for token in tokens
        )

    items = [(n, make_random_text(rng.choice([3, 4, 5, 9, 14]))) for n in range(25)]
    items += [
        (3, make_random_text(6)),
        (100, items[0][1]),
        items[1],
        (None, make_random_text(3)),
        (7, None),
        (8, "?!"),
    ]
    docs = make_documents(
        spark,
        [(n, make_random_text(rng.randint(0, 70))) for n in range(150)]
        + EDGE_CASE_ROWS[:-1],
    )
    result = collect_sorted(find_overlap(docs, table(spark, BENCHMARK, items), rule))

    expected = plain.find_overlaps([row["text"] for row in result], items, window=5)
    assert len(result) == docs.count() and {row["contaminated"] for row in result} == {
        True,
        False,
    }
    for row, (word_count, hits, item_ids) in zip(result, expected):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            word_count,
            len(hits),
            item_ids,
        )
        assert row["contaminated"] == (0 < word_count <= 20 * len(hits))
        assert [span["first_word"] for span in row["spans"]] == sorted(
            hits - {n + 1 for n in hits}
        )


def test_contamination_requires_five_percent_overlap_and_a_full_window(spark):
    item = make_text("item", 30, "south").split()
    texts = [
        f"{make_text(1, 247)} {' '.join(item[5:18]).upper()}".replace("Ó", "ó").replace(
            "Ñ", "ñ"
        ),
        f"{make_text(1, 248)} {' '.join(item[5:18])}",
        " ".join(item[:12]),
        " ".join(item[12:24]),
    ]
    benchmark = table(spark, BENCHMARK, [(1, " ".join(item))])
    adjacent_docs = (
        make_documents_from_texts(spark, texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert rows(drop_contaminated(adjacent_docs, benchmark), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_remove_spans_preserves_surrounding_text(spark):
    benchmark = table(spark, BENCHMARK, [(1, "Two plus två"), (2, "två is four")])
    texts = [
        "😀: TWO, plus två is four! so two plus två",
        f"{LONG_TEXT} two plus två.",
        "no",
        None,
    ]
    cleaned = collect_sorted(
        remove_spans(find_overlap(make_documents_from_texts(spark, texts), benchmark))
    )
    assert [row["text"] for row in cleaned] == [
        "😀: ! so ",
        f"{LONG_TEXT} .",
        "no",
        None,
    ]


def test_empty_benchmark_yields_word_counts_and_no_matches(spark):
    result = find_overlap(
        make_documents_from_texts(spark, ["one two"]), table(spark, BENCHMARK, [])
    )
    assert rows(result, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]


def test_multi_block_benchmark_scans_once_without_materializing_text(
    spark, tmp_path, capsys
):
    items = [(n, make_text(n, 30, "south")) for n in range(60)]
    texts = [f"{make_text(n, 20)} {items[n % 60][1][n:]}" for n in range(150)]
    make_documents_from_texts(spark, texts).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    rule = OverlapRule(13, 20, 3_000, 500)
    result = find_overlap(docs, table(spark, BENCHMARK, items), rule)
    expected = [(len(hits), ids) for _, hits, ids in plain.find_overlaps(texts, items)]
    assert [
        (row["n_hit"], row["item_ids"]) for row in collect_sorted(result)
    ] == expected
    result.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "RDD" not in plan
    )


def test_text_larger_than_shard_stays_within_memory_bound():
    text = LONG_TEXT.encode() * 4
    assert measure_peak_bytes(
        lambda: decontamination._search_shard([], [text])
    ) < 150 * len(text.split())
