"""Test language identification: vector operations, held-out accuracy and edge cases."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import language
from chalkline.llm.language import (
    LetterVectorSpace,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    make_documents,
    collect_sorted,
    measure_peak_bytes,
    make_text,
    make_documents_from_texts,
)

EXAMPLES = [(n, make_text(n, 60, lang), lang) for n in range(12) for lang in SYLLABLES]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, "label missing", None), (2, None, "void"), (3, "123", "digits")]
    return fit_language_model(make_documents(spark, EXAMPLES + invalid_rows))


def pack_trigram(trigram):
    first, second, third = map(ord, trigram.replace(" ", "\0"))
    return first << 42 | second << 21 | third


def encode_trigram(trigram):
    return LetterVectorSpace().bind(np.array([pack_trigram(trigram)]))[0].astype(float)


def extract_trigrams(text):
    letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [letters[i : i + 3] for i in range(len(letters) - 2)]


def build_profile(*texts):
    counts = Counter(trigram for text in texts for trigram in extract_trigrams(text))
    total = sum(
        round(4 * count**0.5) * encode_trigram(trigram)
        for trigram, count in counts.items()
    )
    return total / np.linalg.norm(total)


def test_binding_is_multiplicative_and_order_sensitive():
    assert set(encode_trigram("abc")) == {-1, 1}
    assert np.array_equal(
        encode_trigram("abc") * encode_trigram("abd"),
        encode_trigram("xyc") * encode_trigram("xyd"),
    )
    assert all(
        abs(encode_trigram("abc") @ encode_trigram(other)) < 200
        for other in ("acb", "cba", "abd")
    )


def test_trigram_vector_is_product_of_letter_vectors_rotated_by_position():
    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def encode_letter(character):
        lanes = (splitmix64(splitmix64(ord(character)) + lane) for lane in range(32))
        return np.array(
            [1 - 2 * (lane >> (bit ^ 7) & 1) for lane in lanes for bit in range(64)]
        )

    expected = (
        np.roll(encode_letter("ñ"), 128)
        * np.roll(encode_letter("ж"), 64)
        * encode_letter("a")
    )
    assert np.array_equal(encode_trigram("ñжa"), expected)


@given(st.lists(st.text("aAbñ語 ,1"), min_size=2, max_size=4), st.integers(1, 20))
def test_trigram_counts_are_independent_of_chunk_size(texts, chunk_size):
    batch = [text.encode() for text in texts]
    group_ids = np.arange(len(texts)) % 2
    trigrams, trigram_group_ids, counts = language._count_trigrams(
        batch, group_ids, chunk_size
    )
    expected = Counter(
        (pack_trigram(t), n)
        for n, text in zip(group_ids, texts)
        for t in extract_trigrams(text)
    )
    assert dict(zip(zip(trigrams, trigram_group_ids), counts)) == expected


def test_long_text_without_whitespace_stays_within_memory_bound():
    text = b"abcdefg," * 2_500_000
    assert measure_peak_bytes(
        lambda: language._count_trigrams([text], np.zeros(1, int))
    ) < 5 * len(text)


def test_score_is_cosine_similarity_of_profile_and_prototype(spark, model):
    text = "Que LA ño, 42 pación!\n mibu"
    prototype = build_profile(
        *(example for _, example, lang in EXAMPLES if lang == "south")
    )
    (result,) = collect_sorted(
        identify_languages(make_documents_from_texts(spark, [text]), model)
    )
    assert result["lang_pred"] == "south"
    assert result["score"] == pytest.approx(build_profile(text) @ prototype)


def test_identifies_short_unseen_texts_regardless_of_label(spark, model, spread_out):
    languages = list(SYLLABLES) * 100
    unseen_rows = [
        (n, make_text(-n, 3, lang), "wrong") for n, lang in enumerate(languages)
    ]
    result = collect_sorted(
        identify_languages(make_documents(spark, unseen_rows), model)
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert (
        np.mean(
            [row["lang_pred"] == expected for row, expected in zip(result, languages)]
        )
        > 0.98
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        f"{make_text(1, 500, 'east')} {LONG_TEXT}",
        "語",
        None,
        "",
        " 12 + 😀 ",
        "́",
    ]
    result = collect_sorted(
        identify_languages(make_documents_from_texts(spark, texts), model)
    )
    assert result[0]["lang_pred"] == "north"
    assert result[1]["lang_pred"] in SYLLABLES and 0 <= result[1]["score"] < 0.1
    assert {(row["lang_pred"], row["score"]) for row in result[2:]} == {("und", 0)}


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        make_documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    empty_model = fit_language_model(make_documents(spark, []))
    results = [
        identify_languages(make_documents_from_texts(spark, ["same"]), model)
        for model in (tied_model, empty_model)
    ]
    assert [result.first().lang_pred for result in results] == ["a", "und"]
