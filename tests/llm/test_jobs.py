"""Test the corpus jobs on sample data, edge-case rows and empty tables."""

import hashlib
import re
import zlib

import pandas as pd
import pytest

from chalkline.llm import __main__ as command
from chalkline.llm import definitions, jobs
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK,
    EMBEDDINGS,
    LABELS,
    EDGE_CASE_ROWS,
    make_documents,
    table,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_same_rows, exact_auc, rows, run_sql

NATIVE_JOBS = [jobs.secret_findings, jobs.licence_findings, jobs.quality_verdicts]
DEFINITIONS = {
    jobs.source_divergence: definitions.SOURCE_DIVERGENCE_SQL,
    jobs.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
    jobs.benchmark_matches: definitions.BENCHMARK_MATCHES_SQL,
}


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Provide a job runner that returns the labelled sample documents and the job's result."""
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    docs = docs.merge(labels, how="left").set_index("doc_id").sort_index()

    def run_job(job):
        result = (
            job(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert result.index.equals(docs.index)
        return docs, result

    return run_job


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_corpus")
    with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(903, 1, 1), (903, 0, 0), (904, None, 0), (None, 1, None)]
    table(spark, LABELS, labels).write.parquet(f"{folder}/labels.parquet")
    items = [(1, "one"), (1, "one"), (None, "ka to"), (2, None)]
    table(spark, BENCHMARK, items).write.parquet(f"{folder}/benchmark.parquet")
    vectors = [
        (0, [0.5, 1.0]),
        (-50, [0.0, 0.0]),
        (100, None),
        (150, [float("nan"), 1.0]),
    ]
    vectors += [(1, [1.0, None]), (2, [0.5, 1.0]), (3, [0.5, 1.0]), (None, [2.0, 2.0])]
    with_clashing_columns(table(spark, EMBEDDINGS, vectors)).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def hash_buckets(docs, bucket_count):
    return docs.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % bucket_count
    )


@pytest.mark.parametrize("job", jobs.RANKING_JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_ranking_matches_sql_definition(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(DEFINITIONS[job], folder)
    assert_same_rows(job(spark, folder), expected)
    assert (len(expected) == 0) == (tables == "empty_corpus")


@pytest.mark.parametrize("job", jobs.DOCUMENT_JOBS)
def test_one_result_per_row_for_edge_case_and_empty_inputs(
    spark, odd_corpus, empty_corpus, job
):
    result = job(spark, odd_corpus)
    empty_result = job(spark, empty_corpus)
    assert sorted(result.toArrow()["doc_id"].to_pylist(), key=str) == sorted(
        (doc_id for doc_id, *_ in EDGE_CASE_ROWS), key=str
    )
    assert rows(empty_result) == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_jobs_do_not_start_python_workers(spark, odd_corpus, monkeypatch, job):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    assert len(job(spark, odd_corpus).collect()) == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.licence_findings, jobs.source_mix]
)
def test_final_plan_scans_texts_once_without_shuffle(spark, odd_corpus, capsys, job):
    job(spark, odd_corpus).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search(r"\bExchange|NestedLoop", plan)


def test_cli_writes_result_and_slot_map(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["shard_assignments", "--data", odd_corpus, "--output", str(tmp_path)])
    assert spark.read.parquet(
        f"{tmp_path}/results/shard_assignments/v*"
    ).count() == len(EDGE_CASE_ROWS)
    assert (tmp_path / "slot_map/v000001-16-shards").is_dir()


def test_source_mix(run):
    docs, result = run(jobs.source_mix)
    sizes = docs.text.map(lambda text: len(plain.words(text)))
    targets = plain.compute_mix_targets(sizes.groupby(docs.source).sum().to_dict())
    assert result["size"].equals(sizes) and (result.taken <= 3 * sizes).all()
    assert result.source_size.equals(sizes.groupby(docs.source).transform("sum"))
    assert list(result.target) == pytest.approx(list(docs.source.map(targets)))
    assert result.taken.groupby(docs.source).sum().to_dict() == pytest.approx(
        targets, rel=0.001
    )


def test_document_languages(run):
    docs, result = run(jobs.document_languages)
    assert (result.held_out == (hash_buckets(docs, 4) == 2)).all()
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.98
    assert result.score.between(0, 1).all()


def test_pseudonymised_documents(run):
    docs, result = run(jobs.pseudonymised_documents)
    pii_pattern = re.compile(r"\w[\w.]*@[\w.]+\w|555-\d{4}|\d+\.\d+\.\d+\.\d+")
    for original, masked in zip(docs.text, result.text):
        numbers = set(re.findall(r"\b\d{16}\b", original))
        cards = {
            number for number in numbers if re.match("2[2-7]|35|4|5[0-8]|6", number)
        }
        pii = [*pii_pattern.findall(original), *cards]
        assert all(number in masked for number in numbers - cards)
        assert (original != masked) == bool(pii) and not any(
            value in masked for value in pii
        )
    assert result.n_replaced.sum() > 20


def test_toxicity_scores(run):
    docs, result = run(jobs.toxicity_scores)
    assert (result.held_out == (hash_buckets(docs, 3) == 1)).all()
    assert (result.predicted == (result.score >= 0.7)).all()
    eval_mask = result.held_out & docs.toxic.notna()
    assert exact_auc(result.score[eval_mask], docs.toxic[eval_mask]) > 0.9
    assert (result.predicted == docs.toxic)[eval_mask].mean() > 0.95


def test_secret_findings(run):
    docs, result = run(jobs.secret_findings)
    secrets = docs.text.map(plain.secrets)
    assert result.base_sha256.equals(
        secrets.map(lambda s: digest("%s:%d:%d" % x for x in s))
    )
    for kind in ("assign", "access", "hex"):
        assert result[f"n_{kind}"].equals(
            secrets.map(lambda s: sum(x[0] == kind for x in s))
        )
    assert result.n_assign.sum() > 5


def test_shard_assignments(run):
    docs, result = run(jobs.shard_assignments)
    assert result.text_crc32.equals(
        docs.text.map(lambda text: zlib.crc32(text.encode()))
    )
    shards = result.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [result["size"].sum() / 16] * 16, rel=0.01
    )
    assert (shards.slot.rank() == result.slot + 1).all()


def test_benchmark_overlap(run, sample_dir):
    docs, result = run(jobs.benchmark_overlap)
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").values.tolist()
    expected = [
        [word_count, len(hits), len(ids), digest(ids), 0 < word_count <= 20 * len(hits)]
        for word_count, hits, ids in plain.find_overlaps(docs.text, items)
    ]
    assert (
        result.drop(columns="spans").values.tolist() == expected
        and result.contaminated.any()
    )


def test_licence_findings(run):
    docs, result = run(jobs.licence_findings)
    mentions_licence = docs.text.str.contains(
        r"(?i)\b(?:licensed?|rights\W+reserved)\b"
    )
    assert (
        result.licence.notna().equals(mentions_licence)
        and result.licence.nunique() == 5
    )


def test_near_duplicates(run):
    docs, result = run(jobs.near_duplicates)
    fingerprints = [plain.simhash(text) for text in docs.text]
    assert list(result.fingerprint) == [f"{value:016x}" for value in fingerprints]
    assert list(result.component_id) == list(
        docs.index[plain.connected_components(fingerprints, 4)]
    )


def test_quality_verdicts(run):
    docs, result = run(jobs.quality_verdicts)
    counts = pd.DataFrame(map(plain.text_counts, docs.text), index=docs.index)
    assert (
        result[counts.columns].equals(counts)
        and not (result.kept & result.base_failed).any()
    )
    pass_rates = result.kept[~result.base_failed].groupby(docs.quality).mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.3
