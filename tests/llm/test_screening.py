"""Tests for the Bloom prefilter that avoids shuffling most texts, and the operators that use it."""

import pytest
from pyspark.sql import functions as F

from chalkline.llm import jobs
from chalkline.llm.columns import BROADCAST_LIMIT_SETTING, lookup_join
from chalkline.llm.divergence import collapse_copies
from chalkline.llm.screening import sparse_lookup_join, split_by_bloom_filter
from chalkline.llm.secret_scan import find_secrets
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.surrogates import Surrogates, replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_documents_from_texts,
    with_clashing_columns,
)
from tests.support import rows


def collect_checksums(df):
    return rows(df.select(F.xxhash64(F.to_json(F.struct("*")))))


def has_prefilter(df):
    return "bit_or" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(1_000, 500), (100, 12_000), (10, 95_000)]
)
def test_bloom_filter_has_no_false_negatives_and_fewer_false_positives_when_larger(
    spark, configure, limit, most_strangers
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    input_df = spark.range(100_000).selectExpr("int(id) AS own")
    non_matches, candidates = split_by_bloom_filter(
        input_df, spark.range(0, 100_000, 20), 5_000, id=F.col("own")
    )
    non_matches, candidates = (
        df.toArrow()["own"].to_pylist() for df in (non_matches, candidates)
    )
    assert sorted(non_matches + candidates) == list(range(100_000))
    assert (
        set(candidates) >= set(range(0, 100_000, 20))
        and len(candidates) <= 5_000 + most_strangers
    )


@pytest.mark.parametrize("limit", [-1, 0, 1, 1_000])
def test_join_strategies_agree_on_edge_case_rows(spark, configure, limit):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    lookup_df = (
        docs.filter("doc_id IS NULL OR doc_id % 2 != 0").select("doc_id").distinct()
    )
    expected = collect_checksums(
        lookup_join(docs, lookup_df, doc_id=F.col("doc_id"))[0]
    )
    configure(BROADCAST_LIMIT_SETTING, limit)
    actual, _ = sparse_lookup_join(docs, lookup_df, doc_id=F.col("doc_id"))
    assert collect_checksums(actual) == expected and has_prefilter(actual) == (
        limit == 1
    )
    unmatched, match_col = sparse_lookup_join(
        docs, lookup_df.filter("doc_id = 0"), doc_id=F.col("doc_id")
    )
    assert rows(unmatched, match_col) == [(None,)] * len(EDGE_CASE_ROWS)


def collapsed(docs):
    return collapse_copies(docs).withColumn("holders", F.sort_array("holders"))


@pytest.mark.parametrize("operator", [drop_near_duplicates, find_secrets, collapsed])
def test_prefilter_does_not_change_operator_results(
    spark, sample_dir, configure, operator
):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    docs = docs.union(docs.filter("doc_id % 100 = 0"))
    expected = collect_checksums(operator(docs))
    configure(BROADCAST_LIMIT_SETTING, 10)
    actual = operator(docs)
    assert has_prefilter(actual) and collect_checksums(actual) == expected


def test_prefilter_does_not_change_name_replacement(spark, configure):
    # These names are fictitious.
    docs = make_documents_from_texts(
        spark,
        ["John Smith wrote.", "Later Smith agreed.", "Mary Jones left.", "No one."],
    )
    expected = collect_checksums(replace_personal_data(docs, Surrogates(b"key")))
    configure(BROADCAST_LIMIT_SETTING, 1)
    actual = replace_personal_data(docs, Surrogates(b"key"))
    assert has_prefilter(actual) and collect_checksums(actual) == expected
