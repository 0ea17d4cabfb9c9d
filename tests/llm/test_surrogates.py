"""Tests for replacing personal data with surrogates. All personal data here is synthetic."""

import ipaddress
import random
import re

import pytest

from chalkline.llm.entities import GIVEN_NAMES
from chalkline.llm.surrogates import Surrogates, replace_personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_sorted,
    make_text,
    make_documents_from_texts,
)
from tests.support import rows

KEYED_SURROGATES = Surrogates(b"made-up key for the tests")
LATIN_WOMEN, LATIN_MEN, RUSSIAN_WOMEN, RUSSIAN_MEN, _, GREEK_MEN, _, ACCENTED_MEN = (
    GIVEN_NAMES
)


def collect_replacements(spark, texts, surrogates=KEYED_SURROGATES):
    """Return the (entity kind, surrogate value) pairs for each text."""
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["surrogates"]
        ]
        for row in collect_sorted(
            replace_personal_data(make_documents_from_texts(spark, texts), surrogates)
        )
    ]


def to_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_surrogates_preserve_format_and_validity(spark):
    originals = [
        ("email", "Jo.Doe-7@mail3.example.com"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ipv4", "192.0.2.44"),
        ("card", "4111-1111-1111-1111"),
        ("card", "4111111111111112"),
        ("ssn", "078-05-1120"),
        ("phone", "(202) 555-0143"),
        ("phone", "202 555 0144"),
        ("card", "3056 930902 5904"),
        ("street", "48B Upper Quill"),
    ]
    texts = [
        f"é😀 at {value}{' Road' * (kind == 'street')}, ok" for kind, value in originals
    ]
    replacements = [
        replacement for (replacement,) in collect_replacements(spark, texts)
    ]
    for (kind, value), (new_kind, new_value) in zip(originals, replacements):
        assert (new_kind, to_format_mask(new_value)) == (
            kind,
            to_format_mask(value),
        ) and new_value != value
    email, iban, address, valid_card, invalid_card, *_ = (
        value for _, value in replacements
    )
    assert email.endswith(".com") and ipaddress.ip_address(address)
    assert int(f"{iban[4:].replace(' ', '')}1314{iban[2:4]}") % 97 == 1
    assert (
        valid_card[0] == "4"
        and passes_luhn(valid_card)
        and not passes_luhn(invalid_card)
    )


def test_names_preserve_gender_and_script(spark):
    texts = [
        "Anna Whitlock",
        "Dr. John Birch",
        "Ольга Морозова",
        "Иван Морозов",
        "Νίκος Παππάς",
    ]
    surrogate_names = [
        [value for _, value in names] for names in collect_replacements(spark, texts)
    ]
    name_pools = [LATIN_WOMEN, LATIN_MEN, RUSSIAN_WOMEN, RUSSIAN_MEN, GREEK_MEN]
    surname_patterns = [
        "[A-Z][a-z]{7}",
        "[A-Z][a-z]{4}",
        r"[Ѐ-ӿ]{5}ова",
        r"[Ѐ-ӿ]{5}ов",
        r"[Ͱ-Ͽ]{6}",
    ]
    for (first, last), pool, pattern, text in zip(
        surrogate_names, name_pools, surname_patterns, texts, strict=True
    ):
        assert first.lower() in pool and first.istitle() and re.fullmatch(pattern, last)
        assert first not in text and last not in text


def test_preserves_titles_and_replaces_all_name_parts(spark):
    docs = make_documents_from_texts(
        spark, ["Herr Dr. Lorz-Quandt met John Quincy Birch, the Birch-led team said."]
    )
    text = replace_personal_data(docs, KEYED_SURROGATES).first().text
    assert re.fullmatch(
        r"Herr Dr\. \w+-\w+ met \w+ \w+ (\w+), the \1-led team said\.", text
    )
    assert not re.search("Lorz|Quandt|John|Quincy|Birch", text)


def test_detects_names_with_initials_and_particles(spark):
    expected_patterns = {
        "John Q. Birch": r"\w+ Q\. \w{5}",
        "Dr. J.R. Birch": r"Dr\. J\.R\. \w{5}",
        "Mary O'Quill": r"\w+ O'\w{5}",
        "Anna van der Lorz": r"\w+ van der \w{4}",
        "Mme Quill de la Lorz": r"Mme \w{5} de la \w{4}",
        "José\xa0Quíllez": rf"(?i:{'|'.join(ACCENTED_MEN)})\xa0\w{{7}}",
    }
    results = collect_sorted(
        replace_personal_data(
            make_documents_from_texts(spark, expected_patterns), KEYED_SURROGATES
        )
    )
    for row, (original, pattern) in zip(
        results, expected_patterns.items(), strict=True
    ):
        assert re.fullmatch(pattern, row["text"])
        assert set(re.findall(r"\w{4,}", original)).isdisjoint(
            re.findall(r"\w+", row["text"])
        )


def test_iban_match_excludes_trailing_tokens(spark):
    iban = "BE68 5390 0754 7034"
    texts = [
        iban,
        f"{iban} BIC",
        f"{iban} 1000 EUR",
        f"{iban} DE89 3704 0044 0532 0130 00",
    ]
    standalone, *with_suffix, two_ibans = collect_replacements(spark, texts)
    assert with_suffix == [standalone, standalone] and two_ibans[:1] == standalone
    assert [kind for kind, _ in two_ibans] == ["iban", "iban"]


def test_ipv6_and_mac_surrogates_are_valid_and_consistent_across_formats(spark):
    originals = [
        "2001:db8::8a2e:7",
        "2001:0DB8:0000:0000:0000:0000:8A2E:0007",
        "2001:db8:1::",
    ]
    originals += ["00:00:5e:00:53:af", "00-00-5E-00-53-AF"]
    surrogates = [
        value
        for ((_, value),) in collect_replacements(
            spark, [f"to {address}: ok" for address in originals]
        )
    ]
    assert [re.sub(r"\w", "x", value) for value in surrogates] == [
        re.sub(r"\w", "x", v) for v in originals
    ]
    compressed, expanded, other = map(ipaddress.IPv6Address, surrogates[:3])
    assert (
        compressed == expanded != other
        and surrogates[1].isupper()
        and set(surrogates).isdisjoint(originals)
    )
    assert re.fullmatch("[0-9a-f:]+", surrogates[3]) and surrogates[4] == surrogates[
        3
    ].upper().replace(":", "-")


def test_national_and_international_phone_formats_share_surrogate(spark):
    texts = ["020 7946 0123", "+44 20 7946 0123", "01.99.00.45.67", "+33 1.99.00.45.67"]
    london, london_intl, paris, paris_intl = collect_replacements(spark, texts)
    assert london == london_intl and paris == paris_intl and london and paris


def test_ignores_code_timestamps_and_number_sequences(spark):
    texts = [
        "std::vector, dead::beef and x[1::2] at 12:30:45 on 01.02.2024 10:15 or 01-02-2024",
        "100 200 300 4000 5000 and 01 02 03 04 05 06 07",
        "digest aa:bb:cc:dd:ee:ff:00:11:22:33 of ::1",
        "Anna de facto crossed the Road",
    ]
    assert collect_replacements(spark, texts) == [[]] * len(texts)


def test_entity_variants_share_surrogate_across_documents(spark):
    first_doc, second_doc = collect_replacements(
        spark,
        [
            "Anna Whitlock, a.w@example.org, +1 (202) 555-0143. Whitlock left, and Anna slept.",
            "Ask Ms Whitlock at A.W@EXAMPLE.ORG or 202-555-0143 or +12025550143.",
        ],
    )
    given_name, surname, email, phone, repeated_surname, repeated_given_name = (
        value for _, value in first_doc
    )
    assert (given_name, surname) == (repeated_given_name, repeated_surname)
    assert [value for _, value in second_doc[:2]] == [surname, email.upper()]
    assert {re.sub(r"\D", "", value) for _, value in second_doc[2:]} == {
        re.sub(r"\D", "", phone)
    }


def test_small_value_spaces_avoid_collisions_and_leaks(spark, spread_out):
    originals = [f"{n // 100}.{n // 10 % 10}.{n % 10}.1" for n in range(700)]
    originals += [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"]
    surrogates = [
        value
        for ((_, value),) in collect_replacements(spark, originals + originals[:50])
    ]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert surrogates[len(originals) :] == surrogates[:50]
    assert {to_format_mask(value) for value in surrogates[:700]} == {"0.0.0.0"}


def test_surrogates_are_deterministic_per_key(spark):
    texts = ["write to someone@example.org"]
    with_same_key, with_other_key = (
        Surrogates(key) for key in (b"made-up key for the tests", b"another")
    )
    assert collect_replacements(spark, texts) == collect_replacements(
        spark, texts, with_same_key
    )
    assert collect_replacements(spark, texts) != collect_replacements(
        spark, texts, with_other_key
    )
    with pytest.raises(ValueError):
        Surrogates(b"")


def test_clean_and_edge_case_texts_are_unchanged(spark):
    clean_text = "On 2024-09-08 v1.2.3.4.5 cost 1,250.75 @ 3.1415926535897932; +3 for Anna and me."
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (1, clean_text)])
    assert rows(
        replace_personal_data(docs, KEYED_SURROGATES).drop("surrogates")
    ) == rows(docs)


def test_detects_adjacent_entities_at_end_of_long_text(spark):
    suffix = " +44 20 7946 0123 198.51.100.7 4111111111111111 x@example.org"
    (replacements,) = collect_replacements(spark, [LONG_TEXT + suffix])
    assert [kind for kind, _ in replacements] == ["phone", "ipv4", "card", "email"]


def pseudonymize_texts(spark, *texts):
    return [
        row["text"]
        for row in collect_sorted(
            replace_personal_data(
                make_documents_from_texts(spark, texts), KEYED_SURROGATES
            )
        )
    ]


def test_detects_entities_in_scripts_without_spaces(spark):
    original = "电话555-123-4567，IP是10.1.2.3，卡号4111111111111111，写信到jo@example.org吧，或 用户@例子.中国"
    (replacements,), (result,) = collect_replacements(
        spark, [original]
    ), pseudonymize_texts(spark, original)
    assert [kind for kind, _ in replacements] == [
        "phone",
        "ipv4",
        "card",
        "email",
        "email",
    ]
    assert to_format_mask(result[:-8]) == to_format_mask(original[:-8])


def test_unformatted_card_number_requires_issuer_prefix_checksum_or_context(spark):
    texts = ["created_at 1700000000000, ISBN 9780306406157, id 1700000000000001"]
    texts += ["4111111111111112", "5900000000000018", "card no. 9780306406157"]
    assert [
        len(replacements) for replacements in collect_replacements(spark, texts)
    ] == [0, 1, 1, 1]


def test_surrogate_names_are_unique_and_absent_from_corpus(spark, spread_out):
    texts = [
        f"{name.title()} Jones met Isabel. {name.title()} left."
        for name in LATIN_WOMEN[:10]
    ]
    texts.append(", ".join(name.title() for name in LATIN_WOMEN[14:]))
    *results, name_list_text = pseudonymize_texts(spark, *texts)
    pattern = re.compile(r"(\w+) (\w+) met (\w+)\. \1 left\.")
    given_names, surnames, other_names = map(
        set, zip(*(pattern.fullmatch(text).groups() for text in results))
    )
    assert [
        len(names)
        for names in (
            given_names,
            surnames,
            other_names,
            given_names | surnames | other_names,
        )
    ] == [10, 1, 1, 12]
    assert name_list_text == texts[-1].replace("Isabel", *other_names)
    assert (given_names | surnames | other_names).isdisjoint(
        re.findall(r"\w+", " ".join(texts))
    )


def test_learns_names_from_context_and_corpus(spark):
    clean_texts = [
        "Brown bread and brown rice are new.",
        "The brown hen is new.",
        "A new brown coat.",
        "New Quillton said that its pier is open.",
    ]
    full_name_text, surname_text, unlisted_text, greeting_text, *clean_results = (
        pseudonymize_texts(
            spark,
            "John Smith wrote.",
            "Later Smith agreed.",
            "Kevin Brown met Jessica Taylor.",
            "Thanks Peter The report is late. The end.",
            *clean_texts,
        )
    )
    assert (
        surname_text == f"Later {full_name_text.split()[1]} agreed."
        and "Smith" not in full_name_text
    )
    assert set(unlisted_text.split()) & {
        "Kevin",
        "Brown",
        "met",
        "Jessica",
        "Taylor.",
    } == {"met"}
    assert unlisted_text.split()[0].lower() in LATIN_MEN + ACCENTED_MEN
    assert unlisted_text.split()[3].lower() in LATIN_WOMEN + GIVEN_NAMES[-2]
    assert re.fullmatch(
        r"Thanks (?!Peter)\w+ The report is late\. The end\.", greeting_text
    )
    assert clean_results == clean_texts


def test_unlisted_name_is_replaced_across_corpus_once_detected(spark):
    templates = [
        "{} said no.",
        "Dear {}, hello.",
        "We met {} there.",
        "Ask Dr. {} today.",
    ]
    templates += [
        "The prize went to {}.",
        "A photo of {} at home.",
        "Contact: {}",
        "{} scored twice.",
    ]
    rng = random.Random(0)
    names = [
        " ".join(f"{word}ko".title() for word in make_text(n, 2).split())
        for n in range(60)
    ]
    mentions = [
        (name, template) for name in names for template in rng.sample(templates, 3)
    ]
    detectable_names = {
        name for name, template in mentions if template in templates[:4]
    }
    results = pseudonymize_texts(
        spark, *(template.format(name) for name, template in mentions)
    )
    for (name, template), text in zip(mentions, results):
        assert re.fullmatch(re.escape(template).replace(r"\{\}", r"\w+ \w+"), text)
        assert name not in detectable_names or set(name.split()).isdisjoint(
            re.findall(r"\w+", text)
        )
    assert len(detectable_names) >= 50
