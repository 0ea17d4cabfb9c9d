"""Tests for quality rules: metrics against a reference, the binomial bound, and the risk guarantee."""

import random
from fractions import Fraction
from itertools import pairwise
from math import comb, inf

import pytest
from pyspark.sql import functions as F

from chalkline.llm.quality import (
    RiskGuarantee,
    apply_rules,
    binomial_cdf,
    calibrate_rules,
    add_quality_metrics,
)
from tests.llm import plain
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    make_text,
    table,
)
from tests.support import rows


def exact_cdf(successes, trials):
    numerator = sum(
        comb(trials, count) * 19 ** (trials - count) for count in range(successes + 1)
    )
    return float(Fraction(numerator, 20**trials))


def make_measured_documents(spark, first_id, num_docs):
    """Build labelled metrics where good and bad documents overlap in symbol count, especially for code."""
    uniform_expr = "pmod(xxhash64(id, 1), 1000) / 1000"
    return spark.range(first_id, first_id + num_docs).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 200 = 0 THEN 'rare' WHEN id % 8 = 1 THEN 'code' END AS lang",
        "int(id % 3 != 0) AS quality",
        f"int(IF(quality = 0, 90 + 600 * {uniform_expr}, IF(lang = 'code', 300, 100) * {uniform_expr})) n_symbols",
        *(f"1000 AS {name}" for name in ("word_chars", "n_words", "n_lines")),
        *(
            f"0 AS n_{name}"
            for name in ("non_letters", "capitals", "dup_lines", "repeat_words")
        ),
        "false AS base_failed",
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        " ",
        "\x0b",
    ]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 400)))) for n in range(200)
    ]
    half_repeated = "x y z " * 10 + " ".join(map(str, range(30)))
    boundary_rows = [
        (1, "a a a a"),
        (2, make_text(1, 49)),
        (3, make_text(1, 50)),
        (4, half_repeated),
        (5, "z " + half_repeated),
    ]
    actual = collect_sorted(
        add_quality_metrics(
            make_documents(spark, random_rows + boundary_rows + EDGE_CASE_ROWS)
        )
    )
    assert len(actual) == 205 + len(EDGE_CASE_ROWS)
    for row in actual:
        assert row.items() >= plain.text_counts(row["text"]).items()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 100), (40, 1000), (19, 20), (950, 20_000)]
    input_df = table(
        spark, {"k": "bigint", "n": "bigint"}, [*cases, (500_000, 10_000_000)]
    )
    actual = input_df.select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    ).collect()
    expected = {case: pytest.approx(exact_cdf(*case), rel=1e-9) for case in cases}
    expected[500_000, 10_000_000] = pytest.approx(0.5, abs=0.001)
    assert {(k, n): probability for k, n, probability in actual} == expected


def test_risk_guarantee_holds_per_stratum_on_unseen_documents(spark, spread_out):
    labelled = make_measured_documents(spark, 0, 12_000)
    unseen = make_measured_documents(spark, 10**6, 60_000)
    thresholds = calibrate_rules(
        labelled.drop("quality"), labelled.select("doc_id", "quality")
    )
    assert list(thresholds.cutoffs) == ["symbols"]

    strata = {row.stratum: row for row in thresholds.strata.collect()}
    assert (
        strata.keys() == {None, "code"}
        and strata["code"].leeway > 2 * strata[None].leeway
    )
    for row in strata.values():
        assert row.p_value == pytest.approx(exact_cdf(row.false_rejections, row.good))
        assert row.p_value <= 0.05 / 3

    classified = apply_rules(unseen, thresholds)
    rates_df = classified.groupBy("lang", "quality").agg(F.expr("avg(int(!kept))"))
    rejection_rates = {
        (lang, quality): rate for lang, quality, rate in rates_df.collect()
    }
    assert rejection_rates[None, 1] <= 0.05 and 0 < rejection_rates["code", 1] <= 0.05
    assert rejection_rates[None, 0] > 0.95 and rejection_rates["code", 0] > 0.6
    assert rejection_rates["rare", 0] == rejection_rates["rare", 1] == 0


def test_cutoffs_and_filter_decisions_match_exhaustive_search(spark):
    labelled = make_measured_documents(spark, 0, 3_000)
    thresholds = calibrate_rules(
        labelled.drop("quality"), labelled.select("doc_id", "quality")
    )
    docs = labelled.selectExpr(
        "*", "pmod(xxhash64(doc_id), 1000) < 250 AS is_tuning"
    ).collect()

    def score_rejections(rejected):
        return sum(-2 if doc.quality else 1 for doc in rejected)

    tuning_docs = [doc for doc in docs if doc.is_tuning]
    symbol_counts = sorted({doc.n_symbols for doc in tuning_docs})
    _, cutoff = max(
        (
            score_rejections(doc for doc in tuning_docs if doc.n_symbols > low),
            (low + high - 1) / 2000,
        )
        for low, high in pairwise(symbol_counts)
    )
    assert thresholds.cutoffs == {"symbols": cutoff}

    def exceeds_threshold(doc, step):
        return doc.n_symbols / 1000 > cutoff * 1.05**step

    best_steps = {}
    for lang in ("rare", "code", None):
        holdout, candidates = [
            doc for doc in docs if doc.lang == lang and not doc.is_tuning
        ], []
        num_good = sum(doc.quality for doc in holdout)
        for step in range(-61, 60):
            rejected = [doc for doc in holdout if exceeds_threshold(doc, step)]
            false_rejections = sum(doc.quality for doc in rejected)
            if (
                20 * false_rejections < num_good
                and exact_cdf(false_rejections, num_good) <= 0.05 / 3
            ):
                candidates.append(
                    (score_rejections(rejected), -false_rejections, -abs(step), step)
                )
        best_steps[lang] = max(candidates)[-1] if candidates else inf
    expected = [
        (doc.doc_id, not exceeds_threshold(doc, best_steps[doc.lang])) for doc in docs
    ]
    assert rows(apply_rules(labelled, thresholds), "doc_id", "kept") == expected


def test_rejects_low_quality_text_with_reasons_despite_edge_case_labels(spark):
    def generate_text(n):
        low_quality_texts = {
            0: make_text(n).upper(),
            1: make_text(n).replace(" ", " ## "),
        }
        return low_quality_texts.get(n % 10, make_text(n))

    docs = make_documents(
        spark, [(n, generate_text(n), "north") for n in range(400)] + EDGE_CASE_ROWS
    )
    labels = [(n, int(n % 10 > 1)) for n in range(300)]
    labels += [(None, 0), (2, 0), (3, None), (904, 1), (904, 1), (900, 1), (7000, 0)]
    metrics_df = add_quality_metrics(docs)
    classified = apply_rules(
        metrics_df, calibrate_rules(metrics_df, table(spark, LABELS, labels))
    )
    unseen = classified.filter("doc_id BETWEEN 300 AND 399").selectExpr(
        "least(doc_id % 10, 2)", "array_join(failed_rules, ' ')", "kept"
    )
    assert set(rows(unseen)) == {
        (0, "capitals", False),
        (1, "non_letters repeated_words symbols", False),
        (2, "", True),
    }
    assert classified.filter(
        "NOT doc_id BETWEEN 0 AND 399 AND kept = base_failed"
    ).isEmpty()


def test_only_base_checks_apply_without_labels(spark):
    metrics_df = add_quality_metrics(
        make_documents(spark, [(1, make_text(1).upper()), (2, "too short")])
    )
    classified = apply_rules(
        metrics_df, calibrate_rules(metrics_df, table(spark, LABELS, []))
    )
    assert rows(classified, "doc_id", "kept") == [(1, True), (2, False)]
    with pytest.raises(ValueError):
        RiskGuarantee(risk=0)
