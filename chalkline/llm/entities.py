"""PII entity kinds, with detection rules and format-preserving surrogate generation.

Each mention is normalized to a canonical value shared by all spellings of the entity. The value is
then reduced to a shape, which preserves its format and script but none of its content. Surrogates
are generated from the shape alone and rendered in the layout and case of each mention.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from ipaddress import AddressValueError, IPv6Address
from itertools import chain, repeat, takewhile
from typing import NamedTuple

# Common given names, grouped by script and gender. Accented Latin names have their own groups.
GIVEN_NAMES = tuple(
    tuple(group.split())
    for group in (
        "alice amelia anna barbara camille carmen charlotte claire elena elizabeth emily emma "
        "fatima hannah ingrid isabel jane jennifer julia laura linda lucia maria marie mary olivia "
        "patricia priya sarah sofia sophie susan",
        "ahmed andrew antonio carlos charles daniel david diego george hans henry james javier "
        "john joseph juan klaus louis lukas matthew michael miguel oliver paul peter pierre rahul "
        "richard robert stefan thomas william",
        "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        "αθηνά βασιλική δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία",
        "αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος",
        "amélie cécile chloé françoise hélène inés lucía maría mónica sofía",
        "andré andrés björn françois jérôme josé jürgen ramón raúl stéphane",
    )
)
# Honorifics that precede a name.
_TITLES = (
    "Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mrs?|Ms|Prof|Señora?|Sra?|Госпожа|Господин"
)
# Optional surname prefixes that are left unchanged: initials, particles and elided articles.
_INITIALS_AND_PARTICLES = (
    r"(?:[A-ZА-ЯΑ-Ω]\. ?){0,3}(?:(?:d[aeiu]|de[lnr]|l[ae]|v[ao]n) ){0,2}(?:[DOd]['’])?"
)
# Context words that typically appear directly before or after a person's name.
_BEFORE_PERSON = (
    "[Aa]ccording to|asked|Dear|Hello|Hi|interviewed|married|met|[Rr]egards,|said|says|thanked|"
    "[Tt]hanks,?|told|[Ww]ritten by"
)
_AFTER_PERSON = (
    "added|agreed|asked|died|explained|married|met|replied|said|says|spoke|thanked|told|was born|"
    "wrote|writes|dijo|escribió|sagte|schrieb|a dit|a écrit"
)
# Function words that are capitalized at the start of a sentence and must not match as names.
_FUNCTION_WORDS = (
    "After|Also|An|And|As|At|Before|But|By|Earlier|For|From|He|Her|His|However|If|In|Is|It|Its|"
    "Later|Meanwhile|My|No|Not|Now|Of|On|Or|Our|Please|She|So|That|The|Their|Then|There|These|They|"
    "This|To|Today|We|What|When|While|Who|With|Yesterday|You|Your"
)
# Scripts without space-delimited words: Thai, Lao, Myanmar, Khmer, kana, Han and Hangul.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF"
)
# Card issuer prefixes and number lengths, and context words that precede a card number.
_CARD_ISSUER_PATTERN = re.compile(
    r"4.{12}(?:.{3}){0,2}|(?:2[2-7]|5[0-8]).{14}|3[47].{13}|3[0689].{12}|(?:35|6.).{14,17}"
)
_CARD_CONTEXT_PATTERN = re.compile(
    r"(?i)(?:card|carte|karte|tarjeta|visa|amex|карт|卡|カード)[^0-9\n]*$"
)
# Words that end a street name.
_STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
# Russian and Greek surname suffixes that indicate gender.
_GENDERED_ENDING = re.compile(r"(?<=\w)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)$")
# Classes of interchangeable characters. A shape represents each class by its first member.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюяё",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρτφχ",
)
_HEX_DIGITS = "0123456789abcdef"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


class SeededRandom:
    """A deterministic pseudorandom generator that depends only on its seed."""

    def __init__(self, seed: bytes):
        self._state = seed

    def pick[T](self, options: Sequence[T]) -> T:
        """Return a pseudorandom element of ``options``."""
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


class EntityKind:
    """An entity kind whose letters and digits are replaced character by character.

    ``pattern`` has a named group ``value``. ``trigger`` is a cheap RE2 prefilter that matches every
    text containing a mention. A shape is a character class mask, then ``|``, then preserved text.
    Boundary checks consider only ASCII letters, because some scripts put no space before a
    number.
    """

    flags = re.ASCII

    def __init__(self, name: str, trigger: str = "", pattern: str = ""):
        self.name, self.trigger, self.pattern = (
            name,
            trigger,
            re.compile(pattern, self.flags),
        )

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the match start, mention start and mention end offsets of each mention."""
        position = 0
        while match := self.pattern.search(text, position):
            position = match.start() + 1
            if mention := self.valid_part(match["value"]):
                position = match.start("value") + len(mention)
                yield match.start(), match.start("value"), position

    def valid_part(self, candidate: str) -> str:
        """Return the longest prefix that is valid for this kind, or an empty string."""
        return candidate

    def canonical(self, mention: str) -> str:
        """Normalize a mention to the canonical value shared by all its spellings."""
        return "".join(filter(str.isalnum, mention)).lower()

    def shape(self, value: str) -> str:
        """Return the format that a surrogate for ``value`` must preserve."""
        return f"{_shape_mask(value)}|"

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        """Generate a canonical value for ``shape``. A higher ``expansion`` enlarges the value space."""
        mask, _, suffix = shape.rpartition("|")
        return _fill_mask(mask + mask[-1] * expansion, rng) + suffix

    def render(self, mention: str, surrogate: str) -> str:
        """Format the surrogate with the mention's punctuation and case."""
        replacements = filter(str.isalnum, surrogate)
        rendered = (
            (
                _match_case(next(replacements), original)
                if original.isalnum()
                else original
            )
            for original in mention
        )
        return "".join(rendered) + "".join(replacements)


class WordKind(EntityKind):
    """An entity kind whose canonical value includes punctuation."""

    def canonical(self, mention: str) -> str:
        return "".join(character.lower()[0] for character in mention)

    def render(self, mention: str, surrogate: str) -> str:
        return "".join(map(_match_case, surrogate, chain(mention, repeat(mention[-1]))))


class Email(WordKind):
    """An email address. Surrogates preserve the top-level domain."""

    flags = re.UNICODE

    def shape(self, value: str) -> str:
        body, _, tld = value.rpartition(".")
        return f"{_shape_mask(body)}|.{tld}"


class Surname(WordKind):
    """A surname. Surrogates preserve the script, vowel pattern and any gendered suffix."""

    def shape(self, value: str) -> str:
        suffix_match = _GENDERED_ENDING.search(value)
        suffix_start = suffix_match.start() if suffix_match else len(value)
        return f"{_shape_mask(value[:suffix_start])}|{value[suffix_start:]}"


class GivenName(WordKind):
    """A given name. Surrogates come from the same script and gender group.

    An unlisted name is assigned to the group with the most similar suffixes. Once the listed names
    are exhausted, new ones are built by joining prefixes of listed names with the suffix of one.
    """

    def __init__(self, groups: Sequence[Sequence[str]]):
        super().__init__("given_name")
        self._groups = [sorted(set(group)) for group in groups]
        self.listed = {
            name: index for index, group in enumerate(groups) for name in group
        }

    def group_of(self, value: str) -> int | None:
        """Return the name's group index, or None if no listed name ends in its last letter."""
        if value in self.listed:
            return self.listed[value]
        similarities = [
            sum(name.endswith(value[-size:]) for name in group for size in (1, 2, 3))
            / len(group)
            for group in self._groups
        ]
        return similarities.index(max(similarities)) if any(similarities) else None

    def shape(self, value: str) -> str:
        return f"|{self.group_of(value)}"

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        *prefix_names, base_name = (
            rng.pick(self._groups[int(shape[1:])]) for _ in range(1 + expansion)
        )
        return (
            "".join(name[: rng.pick((2, 3))] for name in prefix_names)
            + base_name[-3 * bool(prefix_names) :]
        )


class CardNumber(EntityKind):
    """A card number. Surrogates keep the first digit and pass the Luhn check if the original does."""

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield card number offsets, requiring extra evidence for digits without separators."""
        for match_start, start, end in super().find(text):
            digits = text[start:end]
            if (
                not digits.isdigit()
                or _CARD_ISSUER_PATTERN.fullmatch(digits)
                or (digits[0] in "23456" and _luhn_checksum(digits) == 0)
                or _CARD_CONTEXT_PATTERN.search(text[max(0, start - 24) : start])
            ):
                yield match_start, start, end

    def shape(self, value: str) -> str:
        return f"{_shape_mask(value[2:])}|{value[0]}{min(1, _luhn_checksum(value))}"

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        mask, _, (first_digit, target_checksum) = shape.partition("|")
        body = first_digit + _fill_mask(mask + "0" * expansion, rng)
        return body + str((int(target_checksum) - _luhn_checksum(f"{body}0")) % 10)


class BankAccount(EntityKind):
    """An IBAN. Surrogates preserve the country code and have valid check digits."""

    def valid_part(self, candidate: str) -> str:
        """Drop trailing groups until the mod-97 check passes.

        The pattern can mistake a following uppercase word or number for another group.
        """
        while len(value := self.canonical(candidate)) >= 15:
            if _mod_97(value[4:] + value[:4]) == 1:
                return candidate
            candidate = candidate.rpartition(" ")[0]
        return ""

    def shape(self, value: str) -> str:
        return f"{_shape_mask(value[4:])}|{value[:2]}"

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        bban_and_country = super().draw(shape, rng, expansion)
        return f"{bban_and_country[-2:]}{98 - _mod_97(f'{bban_and_country}00'):02d}{bban_and_country[:-2]}"


class IpAddress(WordKind):
    """An IPv4 address. Surrogates are valid and keep octet widths unless the value space is expanded."""

    def canonical(self, mention: str) -> str:
        return ".".join(str(int(octet)) for octet in mention.split("."))

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        ranges_by_mask = {"0": range(10), "00": range(10, 100), "000": range(100, 256)}
        octet_ranges = (
            range(256) if expansion else ranges_by_mask[mask]
            for mask in shape[:-1].split(".")
        )
        return ".".join(str(rng.pick(options)) for options in octet_ranges)


class Ipv6Address(EntityKind):
    """An IPv6 address. Surrogates keep zero groups and group widths unless the value space is expanded."""

    def valid_part(self, candidate: str) -> str:
        """Require three nonzero groups, since matches with fewer are more often code identifiers."""
        trailing_colons = len(candidate) - len(candidate.rstrip(":"))
        mention = candidate[:-1] if trailing_colons % 2 else candidate
        try:
            groups = self.canonical(mention).split(":")
        except AddressValueError:
            return ""
        return mention if len(groups) - groups.count("0") >= 3 else ""

    def canonical(self, mention: str) -> str:
        return ":".join(
            f"{int(group, 16):x}" for group in IPv6Address(mention).exploded.split(":")
        )

    def shape(self, value: str) -> str:
        return (
            ":".join("0" * len(group.lstrip("0")) for group in value.split(":")) + "|"
        )

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        widths = (4 if expansion else len(group) for group in shape[:-1].split(":"))
        return ":".join(
            f"{rng.pick(range(16**width // 16, 16**width)):x}" for width in widths
        )

    def render(self, mention: str, surrogate: str) -> str:
        def pad_groups(template: str, groups: list[str]) -> str:
            widths = map(len, template.split(":"))
            return ":".join(
                group.zfill(width) for width, group in zip(widths, groups) if width
            )

        head, separator, tail = mention.partition("::")
        groups = surrogate.split(":")
        formatted = (
            pad_groups(head, groups)
            + separator
            + pad_groups(tail, groups[-1 - tail.count(":") :])
        )
        rendered = formatted if self.canonical(formatted) == surrogate else surrogate
        return rendered.upper() if mention.isupper() else rendered


class MacAddress(EntityKind):
    """A MAC address. Surrogates are hexadecimal."""

    def shape(self, value: str) -> str:
        return "|"

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        return "".join(rng.pick(_HEX_DIGITS) for _ in range(12))

    def render(self, mention: str, surrogate: str) -> str:
        return super().render(
            mention, surrogate.upper() if mention.isupper() else surrogate
        )


class NationalPhone(EntityKind):
    """A phone number of nine or ten digits after the trunk prefix 0, which the value excludes."""

    def valid_part(self, candidate: str) -> str:
        return candidate if len(self.canonical(candidate)) in (9, 10) else ""


class StreetAddress(WordKind):
    """A house number and street name. The house number never starts with 0."""

    def draw(self, shape: str, rng: SeededRandom, expansion: int) -> str:
        return rng.pick(string.digits[1:]) + super().draw(shape[1:], rng, expansion)


# Ordered by precedence: when matches overlap, the earlier kind is used.
PATTERN_KINDS = (
    Email(
        "email",
        "@",
        rf"(?<![^\W_{_UNSPACED_SCRIPTS}])(?P<value>[^\W_{_UNSPACED_SCRIPTS}](?:[^\W{_UNSPACED_SCRIPTS}]|[.+%'-]){{0,127}}+@"
        rf"(?:(?:[^\W{_UNSPACED_SCRIPTS}]|-){{1,63}}+\.){{1,8}}[^\W\d_{_UNSPACED_SCRIPTS}]{{2,24}})",
    ),
    Email(
        "email",
        r"[^\x00-\x7F]@|@[\w.-]*[^\x00-\x7F]",
        r"(?<![^\W_])(?P<value>[^\W_][\w.+%'-]{0,127}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
    ),
    BankAccount(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    ),
    IpAddress(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?=[0-9])(?<!\w)(?<![0-9]\.)(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.[0-9])",
    ),
    Ipv6Address(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"(?<!\w)(?<![0-9A-Fa-f:]:)(?P<value>(?:[0-9A-Fa-f]{0,4}:){2,8}[0-9A-Fa-f]{0,4})(?![\w:])",
    ),
    MacAddress(
        "mac",
        r"(?:[:-][0-9A-Fa-f]{2}){5}",
        r"(?<!\w)(?<!\b[0-9A-Fa-f]{2}[:-])"
        r"(?P<value>[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5})(?![:-]?\w)",
    ),
    CardNumber(
        "card",
        r"[0-9]{4}[ -]?[0-9]{4}",
        r"(?=[0-9])(?<![\w+])(?<![0-9][.,-])"
        r"(?P<value>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b",
    ),
    EntityKind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    ),
    EntityKind(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?=[0-9(])(?<!\w)(?P<value>(?:\([0-9]{3}\)[^\w\n]{0,4}|[0-9]{3}[.-])"
        r"[0-9]{3}[ .-][0-9]{4})\b",
    ),
    EntityKind(
        "phone",
        r"\+[0-9]",
        r"\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?"
        r"(?P<value>(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){6,11})\b",
    ),
    # Without parentheses, dashes or a country code, match only when not adjacent to other numbers.
    EntityKind(
        "phone",
        r"[0-9]{3} [0-9]{3} [0-9]{4}",
        r"(?=[2-9])(?<!\w)(?<![0-9][ .,])(?P<value>(?:[2-9][0-9]{2} ){2}[0-9]{4})\b(?![ .,][0-9])",
    ),
    NationalPhone(
        "phone",
        r"0[1-9][0-9]{0,3}[ .-][0-9]{2}",
        r"0(?<![\w+-]0)(?<![0-9][ .,]0)(?P<value>[1-9][0-9]{0,3}(?P<gap>[ .-])"
        r"[0-9]{2,8}(?:(?P=gap)[0-9]{2,4}){0,3})\b(?![ .,:-][0-9])",
    ),
    StreetAddress(
        "street",
        rf"[a-z] (?:{_STREET_SUFFIXES})\b",
        r"(?=[1-9])(?<![\w.,])(?P<value>[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,30}){1,3})"
        rf"(?= (?:{_STREET_SUFFIXES})\b)",
    ),
)
SURNAME = Surname("surname")
NAME_WORD = re.compile(r"\b[^\W\d_]{2,64}\b")

Mention = tuple[int, int, EntityKind, str]


class NamePart(NamedTuple):
    """One word of a candidate person name.

    For a name detected from context alone, ``witness`` is its first word, which must be checked
    against the corpus to rule out an ordinary word.
    """

    value: str
    comes_first: bool
    witness: str | None


class EntityDetector:
    """Detects pattern-based entities, and person names by title, listed given name or context."""

    def __init__(self, given_names: Iterable[str]):
        listed_names = (
            "|".join(re.escape(name.title()) for name in sorted(given_names)) or _TITLES
        )
        excluded_words = f"{_TITLES}|{_FUNCTION_WORDS}|{_BEFORE_PERSON}"
        word = rf"\b(?![a-z]|(?:{excluded_words})\b)[^\W\d_]{{2,64}}\b"
        prefix = (
            rf"(?:(?:{_TITLES})\.?|({listed_names}))[ \xA0]{_INITIALS_AND_PARTICLES}"
        )
        separator = rf"[ \xA0-]{_INITIALS_AND_PARTICLES}"
        self._introduced = re.compile(
            rf"\b(?={prefix}({word})(?:{separator}({word}))?)"
        )
        full_name = rf"({word}){separator}({word})(?:{separator}({word}))?"
        left_context = rf"\b(?:{_BEFORE_PERSON})\s"
        right_context = rf",? (?:{_AFTER_PERSON})\b"
        self._in_context = re.compile(
            rf"\b(?={left_context}{full_name}|{full_name}{right_context})"
        )
        self._called = re.compile(
            rf"\b(?={left_context}({listed_names})\b|({listed_names}){right_context})"
        )
        candidate_name = (
            rf"(?:{listed_names}|\p{{Lu}}\p{{L}}+{separator}\p{{Lu}}\p{{L}}+)"
        )
        person_trigger = rf"{prefix}\p{{Lu}}|{left_context}{candidate_name}|{candidate_name},? (?:{_AFTER_PERSON})"
        self.triggers = [*(kind.trigger for kind in PATTERN_KINDS), person_trigger]

    def mentions(
        self, text: str, triggered: Sequence[bool]
    ) -> tuple[list[Mention], str]:
        """Return each mention as (start, end, kind, canonical value), and the text with matches masked."""
        detected: list[Mention] = []
        for kind in (
            kind for kind, is_triggered in zip(PATTERN_KINDS, triggered) if is_triggered
        ):
            segments, previous_end = [], 0
            for match_start, start, end in kind.find(text):
                detected.append((start, end, kind, kind.canonical(text[start:end])))
                segments += [text[previous_end:match_start], "\n" * (end - match_start)]
                previous_end = end
            text = "".join([*segments, text[previous_end:]])
        return detected, text

    def people(self, text: str) -> Iterator[NamePart]:
        """Yield the words of each name, including standalone listed names next to a context word."""
        for match in self._called.finditer(text):
            value = SURNAME.canonical(match[1] or match[2])
            yield NamePart(value, True, value)
        for pattern in (self._introduced, self._in_context):
            for match in pattern.finditer(text):
                words = takewhile(
                    lambda word: word[0].isupper(), filter(None, match.groups())
                )
                parts = [SURNAME.canonical(word) for word in words]
                is_high_confidence = pattern is self._introduced
                if len(parts) > 1 or (is_high_confidence and not match[1]):
                    for index, part in enumerate(parts):
                        is_first_name = index == 0 and len(parts) > 1
                        yield NamePart(
                            part,
                            is_first_name,
                            None if is_high_confidence else parts[0],
                        )


def _character_class(character: str) -> str:
    """Return the characters that are interchangeable with ``character``.

    Alphanumerics without a predefined class fall back to the characters of the same Unicode
    category in their range of 128 code points.
    """
    base_character = unicodedata.normalize("NFD", character)[0]
    predefined_class = next(
        (members for members in _CHARACTER_CLASSES if base_character in members), None
    )
    if predefined_class or not character.isalnum():
        return predefined_class or character
    unicode_range = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in unicode_range
        if unicodedata.category(candidate) == category
    )


def _shape_mask(value: str) -> str:
    return "".join(_character_class(character)[0] for character in value)


def _fill_mask(mask: str, rng: SeededRandom) -> str:
    return "".join(rng.pick(_character_class(character)) for character in mask)


def _match_case(character: str, model: str) -> str:
    return character.upper()[0] if model.isupper() else character


def _luhn_checksum(digits: str) -> int:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def _mod_97(text: str) -> int:
    return int("".join(str(int(character, 36)) for character in text)) % 97
