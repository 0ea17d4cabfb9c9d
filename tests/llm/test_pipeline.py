"""Tests for the corpus pipeline on injected bad records, edge-case rows and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.interruptions import run_with_crashes
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    make_documents,
    make_toxic_text,
    make_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import count_publications, rows

BENCHMARK_ITEM = make_text("benchmark item", 40, "south")
ORIGINAL = make_text("original", 3000)
CLEAN = {n: make_text(n, 60 + n % 50) for n in range(300)} | {300: ORIGINAL}
TOXIC = {n: make_toxic_text(n) for n in range(400, 480)}
DUPLICATES = {500: CLEAN[7], 501: CLEAN[7].upper(), 502: f"{ORIGINAL} end"}
CONTAMINATED = {600: f"{make_text('leak')} {BENCHMARK_ITEM}"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts_by_id = CLEAN | TOXIC | DUPLICATES | CONTAMINATED
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "north", f"s{n % 4}", len(text))
            for n, text in texts_by_id.items()
        ],
        labels=[(n, 1, int(n in TOXIC)) for n in [*range(200), *range(400, 460)]],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_exactly_its_injected_records(spark, corpus, tmp_path):
    sharded = corpus_pipeline.run(spark, corpus, str(tmp_path))
    *filtered, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}/v*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    expected_by_stage = [CLEAN | DUPLICATES | CONTAMINATED, CLEAN | CONTAMINATED, CLEAN]
    for stage_df, expected in zip(filtered, expected_by_stage, strict=True):
        assert dict(stage_df.dtypes) == DOCUMENTS
        assert rows(stage_df, "doc_id", "text") == sorted(expected.items())

    def count_words_by_source(df):
        return Counter(
            s for s, text in rows(df, "source", "text") for _ in plain.words(text)
        )

    targets = plain.compute_mix_targets(count_words_by_source(filtered[-1]))
    assert dict(count_words_by_source(mixed)) == pytest.approx(targets, abs=1)
    assert rows(sharded, *DOCUMENTS) == rows(mixed)
    assert {shard for (shard,) in rows(sharded, "shard")} == set(range(16))


def test_interrupted_run_resumes_and_new_input_reruns_all_stages(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(spark, tmp_path / "in", documents=[(1, "one")])
    stage_calls = []

    def make_stage(name):
        def passthrough(spark, docs, sf_dir):
            stage_calls.append(name)
            return docs

        return name, passthrough

    def run(run_id="run"):
        return corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out", run_id)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage("a"), make_stage("b")])
    assert rows(run_with_crashes(run, "run"), "doc_id") == [(1,)] and stage_calls == [
        "a",
        "b",
    ]
    make_documents(spark, [(2, "two")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    assert rows(run(), "doc_id") == [(1,), (2,)] and stage_calls == ["a", "b"] * 2
    assert run("again").count() == 2 and stage_calls == ["a", "b"] * 3


def test_rerun_updates_slot_map_and_partitions_output_by_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    input_dir = write_tables(spark, tmp_path / "in")
    output_dir = tmp_path / "out"
    assignments = []
    for batch in ([], CLEAN.items(), [(999, make_text("long", 1500))]):
        make_documents(spark, batch).write.mode("append").parquet(
            f"{input_dir}/documents.parquet"
        )
        assignments.append(
            set(
                rows(
                    corpus_pipeline.run(spark, input_dir, str(output_dir)),
                    "doc_id",
                    "shard",
                )
            )
        )
    assert [len(assignment) for assignment in assignments] == [
        0,
        len(CLEAN),
        len(CLEAN) + 1,
    ]
    assert len(assignments[1] & assignments[2]) > 0.8 * len(CLEAN)
    assert count_publications(output_dir) == {"slot_map": 3, "sharding": 3}
    assert len(list(output_dir.glob("sharding/v000003-*/shard=*"))) == 16


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Training data with enough clean text that no ordinary word in the long row is a spurious toxicity cue."""
    examples = {n: make_text(n, 400) for n in range(200)} | TOXIC
    return write_tables(
        spark,
        tmp_path_factory.mktemp("labelled"),
        documents=examples.items(),
        labels=[(n, 1, int(n in TOXIC)) for n in examples],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def expected_edge_case_rows(stage_name):
    """Return a stage's expected output for the edge-case rows, derived by hand."""
    if stage_name == "simhash_near_dedup":
        # The four texts with no words form one duplicate group, and the three identical rows another.
        return [
            row
            for row in dict.fromkeys(EDGE_CASE_ROWS)
            if row[0] == 900 or plain.words(row[1])
        ]
    if stage_name == "source_mixing":
        # Source b is closest to its target with only its long text; all others reach the epoch cap.
        epochs = {"a": 3, "ü": 3, "": 3}
        return [
            row
            for row in EDGE_CASE_ROWS
            for _ in range(epochs.get(row[3], row[0] == 907))
        ]
    return EDGE_CASE_ROWS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_expected_edge_case_rows_and_preserves_schema(
    spark, labelled, name, stage
):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    expected = with_clashing_columns(
        make_documents(spark, expected_edge_case_rows(name))
    )
    result = stage(spark, docs, labelled)
    empty_result = stage(spark, docs.limit(0), labelled)
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()
    if name == "sharding":
        expected = expected.drop("shard")
        result = result.drop("shard", "virtual_slot")
    assert result.dtypes == expected.dtypes and rows(result) == rows(expected)
