"""Test the CRF against brute-force enumeration and the toxicity model on held-out documents."""

import re
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm import toxicity
from chalkline.llm.blocks import mix64
from chalkline.llm.crf import LinearChainCrf, fit_crf, forward_backward
from chalkline.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    find_cues,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    LABELS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    make_toxic_text,
    measure_peak_bytes,
    make_text,
    table,
    make_documents_from_texts,
)

EXAMPLES = [(n, make_toxic_text(n) if n % 4 == 0 else make_text(n)) for n in range(240)]
TOXICITY_LABELS = [(n, None, int(n % 4 == 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1, 1),
        (903, 1, None),
        (904, 1, 0),
        (904, 1, 0),
        (900, 1, 0),
        (5000, 1, 1),
    ]
    labels = table(spark, LABELS, TOXICITY_LABELS + edge_case_labels)
    return fit_toxicity(make_documents(spark, EXAMPLES + EDGE_CASE_ROWS), labels)


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 4], [1, 1, 6]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(lengths)
    emissions = rng.normal(0, 3, sum(lengths))
    transitions = rng.normal(0, 2, (3, 2))
    is_first = np.concatenate([np.arange(length) == 0 for length in lengths])
    tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
    prev_tags = np.where(is_first, 2, np.roll(tag_sequences, 1, axis=1))
    weights = np.exp(
        tag_sequences @ emissions + transitions[prev_tags, tag_sequences].sum(axis=1)
    )

    pair_marginals, log_partition = forward_backward(emissions, transitions, is_first)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert pair_marginals[:, 1].sum(axis=0) == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )


def test_neutral_token_takes_tag_of_neighbours():
    tokens = np.tile([1, 0, 1, 2, 0, 2], 50)
    tags = np.tile([1, 1, 1, 0, 0, 0], 50)
    is_first = np.arange(300) % 3 == 0
    crf = fit_crf(tokens[None], is_first, tags, size=3, penalty=0.1)
    assert crf.marginals(tokens[None], is_first) == pytest.approx(tags, abs=0.02)


def test_classifies_held_out_documents(spark, model, spread_out):
    held_out_texts = [
        make_toxic_text(-n) if n % 2 else make_text(-n) for n in range(1, 201)
    ]
    results = collect_sorted(
        score_toxicity(make_documents_from_texts(spark, held_out_texts), model)
    )
    assert [row["predicted"] for row in results] == [1, 0] * 100


def test_span_offsets_are_correct_at_end_of_long_text(spark, model):
    texts = [f"{LONG_TEXT} İ😀 Zorblatish, QUIMFLES ka to xyrngoes", LONG_TEXT]
    toxic, clean = collect_sorted(
        score_toxicity(make_documents_from_texts(spark, texts), model)
    )
    span_texts = [texts[0][span["start"] : span["end"]] for span in toxic["spans"]]
    assert span_texts == ["Zorblatish, QUIMFLES", "xyrngoes"]
    assert (toxic["predicted"], clean["predicted"], clean["spans"]) == (1, 0, [])


def test_spans_do_not_cross_document_boundaries(spark, model):
    docs = make_documents_from_texts(
        spark, ["zorblat quimfle", "xyrngo zorblats"]
    ).coalesce(1)
    results = collect_sorted(score_toxicity(docs, model))
    assert [[(s["start"], s["end"]) for s in row["spans"]] for row in results] == [
        [(0, 15)]
    ] * 2


def test_edge_case_rows_score_low_and_are_retained(spark, model):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assert all(
        0 <= row["score"] < 0.3 for row in collect_sorted(score_toxicity(docs, model))
    )
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)


def test_toxic_near_duplicates_do_not_create_false_cues(spark):
    template = f"{make_toxic_text('template')} harmless but rare wording {make_text('rest')}".split()
    near_duplicates = [
        [*template[:n], make_text(-n, 1), *template[n + 1 :]]
        for n in range(len(template))
    ]
    examples = EXAMPLES + [
        (1000 + 4 * n, " ".join(words)) for n, words in enumerate(near_duplicates)
    ]
    tokenised_df = make_documents(spark, examples).select(
        "doc_id",
        F.expr("doc_id % 4 = 0 AS toxic"),
        F.split("text", " ").alias("tokens"),
    )
    cues = find_cues(tokenised_df).collect()
    assert {cue.stem[:4] for cue in cues} == {insult[:4] for insult in INSULTS}


def test_cue_count_is_not_capped(spark):
    word_expr = (
        "concat(IF(toxic, 'x', 'y'), conv(pmod(xxhash64(id, at), 6000), 10, 36))"
    )
    tokens_expr = f"transform(sequence(1, 500), at -> {word_expr}) AS tokens"
    labelled_df = spark.range(1500).selectExpr(
        "id", "id AS doc_id", "id % 4 = 0 AS toxic"
    )
    cues = find_cues(labelled_df.selectExpr("doc_id", "toxic", tokens_expr))
    assert cues.count() == cues.filter("stem LIKE 'x%'").count() == 6000


@pytest.mark.parametrize("piece_length", [1, 2, 5, 16, 1 << 19])
def test_spans_and_evidence_match_brute_force_at_any_chunk_size(piece_length):
    rng = np.random.default_rng(0)
    tagger = LinearChainCrf(rng.normal(0, 0.7, 1 << 20), rng.normal(0, 1, (3, 2)))
    texts = [
        "Ab, çédille-longer-than-eight 語9 x",
        "",
        " !",
        "z" * 40 + " a b c d e f g h",
        "q",
    ]
    results = toxicity._tag_block(
        tagger, [text.encode() for text in texts], piece_length
    ).to_pylist()

    def hash_feature(word, feature_index):
        prefix = word[: (None, 4, 5, 6, 7, 8)[feature_index]]
        char_hashes = mix64(
            np.array([position << 21 | ord(c) for position, c in enumerate(prefix)])
        )
        return (sum(char_hashes.tolist()) + (prefix == word) * (feature_index + 1)) % (
            1 << 20
        )

    for text, row in zip(texts, results):
        tokens = list(re.finditer(r"\w+", text.lower()))
        word_hashes = [0, *(hash_feature(token[0], 0) for token in tokens), 0]
        features = [
            [
                *(hash_feature(token[0], n) for n in range(6)),
                word_hashes[i] + 6,
                word_hashes[i + 2] + 7,
            ]
            for i, token in enumerate(tokens)
        ]
        tag_sequences = np.array(list(product((0, 1), repeat=len(tokens))), int)
        prev_tags = np.insert(tag_sequences, 0, 2, axis=1)[:, :-1]
        emissions = [
            tagger.weights[token_features].sum() for token_features in features
        ]
        weights = np.exp(
            tag_sequences @ emissions
            + tagger.transitions[prev_tags, tag_sequences].sum(axis=1)
        )
        marginals = weights @ tag_sequences / weights.sum()
        runs = groupby(range(len(tokens)), lambda i: marginals[i] >= 0.5)
        spans = [list(run) for is_toxic, run in runs if is_toxic]
        assert [tuple(span.values()) for span in row["spans"]] == [
            (
                tokens[run[0]].start(),
                tokens[run[-1]].end(),
                pytest.approx(marginals[run].max()),
            )
            for run in spans
        ]
        evidence = marginals[marginals >= 0.5].sum() or marginals.max(initial=0)
        assert row["evidence"] == pytest.approx(evidence)


@pytest.mark.parametrize("unit", [b"abcdefg,", b"abcdefgh"])
def test_memory_is_bounded_for_long_text_without_whitespace(unit):
    tagger = LinearChainCrf(np.zeros(1 << 20), np.tile([0.0, -5.0], (3, 1)))
    text = unit * 2_500_000
    assert measure_peak_bytes(lambda: toxicity._tag_block(tagger, [text])) < 8 * len(
        text
    )


def test_scores_are_calibrated_to_class_prior_before_sampling(spark):
    # 5% of the texts without an insult are labelled toxic.
    examples = [
        (n, make_toxic_text(n, 20) if n < 150 else make_text(n, 20))
        for n in range(3150)
    ]
    labels = table(spark, LABELS, [(n, None, int(n < 300)) for n in range(3150)])
    model = fit_toxicity(
        make_documents(spark, examples), labels, TrainingConfig(max_documents=150)
    )
    scored_df = score_toxicity(
        make_documents_from_texts(spark, [make_text(-n, 20) for n in range(1, 200)]),
        model,
    )
    assert scored_df.agg(F.avg("score")).first()[0] == pytest.approx(0.05, abs=0.03)


def test_tagger_learns_context_from_labelled_tokens(spark):
    toxic_rows = [
        ([f"w{n}", "you", "utter", "turnip"], [None, False, True, True])
        for n in range(30)
    ]
    clean_rows = [([f"w{n}", "boil", "the", "turnip"], None) for n in range(30)]
    schema = {"tokens": "array<string>", "tags": "array<boolean>"}
    tagger = fit_tagger(
        table(spark, schema, [*toxic_rows, *clean_rows, (None, None), ([], [])])
    )
    docs = make_documents_from_texts(
        spark, ["so you utter turnip", "so boil the turnip"]
    )
    results = collect_sorted(score_toxicity(docs, ToxicityModel(tagger)))
    assert [len(row["spans"]) for row in results] == [1, 0]


@pytest.mark.parametrize("labels", [[], [(0, 1, 1), (4, 1, 1)], [(1, 1, 0)]])
def test_no_documents_are_dropped_when_a_class_is_missing(spark, labels):
    docs = make_documents(spark, EXAMPLES[:8])
    model = fit_toxicity(
        docs, table(spark, LABELS, labels), TrainingConfig(max_documents=5)
    )
    assert drop_toxic(docs, model).count() == 8
