"""Tests for secret scanning against a reference regex scan. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    build_trigram_index,
)
from chalkline.llm.trigram_queries import required_trigrams
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    make_documents_from_texts,
)
from tests.support import rows

TEXT_FRAGMENTS = """token TOKEN Api_Key apikey passwd secret = : " ' AKIA AKIAAKIA ABCDEFGH01234567 abc12
    0123456789abcdef deadbeef é 😀 İ K ſecret . -""".split() + [
    " ",
    "\n",
]


def spans(row, start="start"):
    return [(span["kind"], span[start], span["end"]) for span in row["secrets"]]


def passes_trigram_filter(pattern, text):
    return required_trigrams(pattern).holds(lambda trigram: trigram in text.lower())


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab.cd", "abc|x", "(abc)?", r"\p{L}abc", "[a[b]]cde", "(?i)éèê"],
)
def test_patterns_without_provably_required_trigrams_have_no_query(pattern):
    assert required_trigrams(pattern) is None


def test_query_requires_all_trigrams_of_one_alternative_per_subpattern():
    pattern = r"(?:alpha|be?ta)\s+[xy]yz(?:omega)+"
    assert passes_trigram_filter(pattern, "ALPHA xyz omega") and passes_trigram_filter(
        pattern, "omega yyz bta"
    )
    assert not any(
        passes_trigram_filter(pattern, text)
        for text in ("alpha xyz", "alp eta xyz omega")
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES if rule.kind != "hex"]
    + ["a(b|cd){1,3}e?fgh", "x[^a]yz{2}"],
)
@settings(max_examples=25, deadline=None, database=None)
@given(data=st.data())
def test_trigram_filter_has_no_false_negatives(pattern, data):
    assert passes_trigram_filter(
        pattern,
        data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii"))),
    )


def test_index_contains_all_trigrams_including_across_chunk_boundaries(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefghijklmNOPQRSTUVWXYZ", k=n))
        for n in (2, 3, 2051, 7000)
    ]
    expected = {
        (text[offset : offset + 3].lower(), doc_id)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - 2)
    }
    assert rows(
        build_trigram_index(make_documents_from_texts(spark, [*texts, None, ""]))
    ) == sorted(expected)


def test_base_rules_match_reference_scan_on_random_and_edge_case_texts(
    spark, spread_out
):
    rng = random.Random(1)
    random_rows = [
        (n % 350 or None, "".join(rng.choices(TEXT_FRAGMENTS, k=40)))
        for n in range(400)
    ]
    overlap_row = (1, "token=token: abcdefgh")
    long_row = (2, LONG_TEXT + " secret = 'abcdef'; é " * 20_000)
    docs = make_documents(spark, [*random_rows, *EDGE_CASE_ROWS, overlap_row, long_row])
    actual = collect_sorted(find_secrets(docs, BASE_RULES))
    assert len(actual) == 402 + len(EDGE_CASE_ROWS)
    assert all(spans(row) == plain.secrets(row["text"]) for row in actual)
    assert {kind for row in actual for kind, _, _ in spans(row)} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_spans_of_known_credential_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
        "stripe_key": "sk_live_" + "Z" * 16,
        "google_key": "AIza" + "Z" * 35,
        "web_token": "eyJ{0}.eyJ{0}.{0}".format("Z" * 9),
        "bearer": "Z" * 16,
        "url_password": "madeup" * 5_000,
    }
    templates = {
        "bearer": "Authorization: Bearer {}",
        "url_password": "db://me:{}@example.org",
    }
    texts = [
        templates.get(kind, "é {} end").format(secret)
        for kind, secret in samples.items()
    ]
    actual = collect_sorted(find_secrets(make_documents_from_texts(spark, texts)))
    extracted = [
        (kind, row["text"][start:end])
        for row in actual
        for kind, start, end in spans(row, "secret_start")
    ]
    assert extracted == list(samples.items())


def test_indexed_rules_scan_only_candidates_and_unindexed_rules_scan_all_rows(
    spark, tmp_path
):
    docs = make_documents_from_texts(spark, ["PIN 1234", "PIN 5678"])
    build_trigram_index(docs.filter("doc_id = 0")).write.parquet(f"{tmp_path}/index")
    rules = [SecretRule("pin", r"PIN (\d+)", group=1), SecretRule("number", r"\d{4}")]
    actual = collect_sorted(
        find_secrets(docs, rules, spark.read.parquet(f"{tmp_path}/index"))
    )
    assert list(map(spans, actual)) == [
        [("pin", 0, 8), ("number", 4, 8)],
        [("number", 4, 8)],
    ]
    assert find_secrets(docs, rules[1:]).filter("size(secrets) = 1").count() == 2


def test_rules_capture_secret_in_last_group_and_do_not_match_empty_text():
    for rule in RULES:
        assert (
            not re.search(rule.pattern, "")
            and re.compile(rule.pattern).groups == rule.group
        )
