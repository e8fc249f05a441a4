"""Finding and masking personal data with built-in functions only.

Regular expressions propose spans, validators (Luhn, mod-97, value ranges) confirm them, and words nearby raise or lower
their score. Offsets count code points from 0 and ends are exclusive. The work is linear in the length of a text, up to
a logarithm of its number of matches.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from touchline.functions.frames import holds
from touchline.llm.expressions import bind, sanitize_text, make_struct, prefix_scan

MIN_SCORE = 0.5
CONTEXT_WEIGHT = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20

# The kinds, in the order in which spans with one start are listed, and the words that speak for each of them.
SUPPORTING_WORDS = {
    "email": "e-?mail|mailto|contact|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address",
    "card": "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "iban": "iban|bank|account|transfer|konto|compte|cuenta",
    "ssn": "ssns?|social security|taxpayer",
    "secret": "token|secret|password|passwd|key|apikey|bearer|credentials?|passwort|contraseña",
}
KINDS = tuple(SUPPORTING_WORDS)

# Words that announce a number which identifies a thing, not a person.
OPPOSING_WORDS = (
    "version|release|isbn|order|invoice|serial|tracking|sku|commit|checksum"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether there are 12 to 19 digits and the last is their Luhn check digit."""

    def weighted(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = _extract_digits(match)
    total = aggregate(
        transform(split(reverse(digits), ""), weighted), lit(0), lambda a, b: a + b
    )
    return when(length(digits).between(12, 19), total % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """Whether an account number, with its first four characters moved to the end and A-Z as 10-35, is 1 modulo 97."""

    def extend(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), extend) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: holds(part.try_cast("int") <= 255))


def _has_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[A-Za-z][0-9]") & match.rlike("[0-9][A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """One way of writing one kind of data.

    ``score`` is that of a confirmed match without any context. A ``core`` match is reported whatever its score.
    ``needs`` is a cheap pattern that every text with a match contains; other texts are not searched.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    core: bool = False
    needs: str = "[0-9]"


# Possessive quantifiers keep Java from recursing on long runs, and look-behinds from rescanning them at every offset.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        core=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _has_valid_octets,
        core=True,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.7, passes_luhn, core=True),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _has_phone_length, core=True),
    # Cards and phone numbers in their usual groups, which are found even when other digits adjoin them.
    Recognizer(
        "card",
        r"[2-6](?<![0-9A-Za-z].)[0-9]{3}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
        0.7,
        passes_luhn,
    ),
    Recognizer(
        "phone", r"(?:\+1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.6
    ),
    Recognizer(
        "phone",
        r"[0-9](?<![0-9+.-].)[0-9]{2}[.-][0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        0.4,
    ),
    Recognizer(
        "phone",
        r"0(?<![0-9A-Za-z+(.-].)(?<![0-9)] .)(?:[ ./-]?[0-9]){8,11}+(?![0-9])",
        0.3,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z].)[A-Z][0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,7}[0-9])[A-Z0-9]{1,4}+){2,7}+",
        0.8,
        passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        _is_valid_ssn,
    ),
    Recognizer(
        "ip",
        r"(?i)(?<![\w:])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){2,6}(?::[0-9a-f]{1,4}){1,5})(?![\w:])",
        0.6,
        needs=":",
    ),
    Recognizer("secret", r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])", 0.9, needs="A[KS]IA"),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
        0.3,
        _mixes_letters_and_digits,
    ),
    Recognizer(
        "secret",
        r"(?i)(?<==)(?<=password=|passwd=|pwd=)[^\s&;,\"']{4,}+",
        0.6,
        needs="=",
    ),
)


def find_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with ``spans``: ``kind``, ``start``, ``end``, ``score`` and ``core``, by start, kind and end.

    Spans of different recognizers may overlap; equal ones are listed once. A null or empty text has none. Every row is
    treated alone, so null ids and repeated rows stay as they are. An existing column ``spans`` is replaced.
    """
    return docs.withColumn(
        "spans",
        bind(
            sanitize_text("text"),
            lambda text: _detect_spans(text, recognizers, min_score),
        ),
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. Texts without a span, null ones too, and all other columns
    are unchanged.
    """

    def masked(text: Column) -> Column:
        return bind(
            _detect_spans(text, recognizers, min_score),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)),
        )

    return docs.withColumn(
        "text", coalesce(bind(sanitize_text("text"), masked), "text")
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    by_need: dict[str, list[Column]] = {}
    for recognizer in recognizers:
        by_need.setdefault(recognizer.needs, []).append(
            _find_validated_matches(text, recognizer)
        )
    searches = (
        when(text.rlike(need), concat(*found)).otherwise(array())
        for need, found in by_need.items()
    )

    def judge(candidates: Column) -> Column:
        def is_strongest_in_its_place(candidate: Column, at: Column) -> Column:
            return ~candidate["place"].eqNullSafe(get(candidates, at + 1)["place"])

        distinct = F.filter(candidates, is_strongest_in_its_place)
        scored = bind(
            _encode_utf32(text),
            lambda wide: transform(
                distinct, lambda each: _score_with_context(each, wide)
            ),
        )
        believed = F.filter(
            scored, lambda span: span["core"] | (span["score"] >= min_score)
        )
        return when(size(candidates) > 0, believed).otherwise(array())

    return bind(sort_array(concat(*searches)), judge)


def _find_validated_matches(text: Column, recognizer: Recognizer) -> Column:
    """The leftmost non-overlapping matches that pass the validator. Their offsets add up from the text between them."""

    def candidate(match: Column, end: Column) -> Column:
        place = make_struct(
            start=end - length(match), kind=KINDS.index(recognizer.kind), end=end
        )
        found = make_struct(
            place=place, core=recognizer.core, score=float(recognizer.score)
        )
        return when(recognizer.confirm(match), found) if recognizer.confirm else found

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        located = F.filter(
            zip_with(matches, ends, candidate), lambda each: each.isNotNull()
        )
        return when(size(matches) > 0, located).otherwise(array())

    return bind(regexp_extract_all(text, lit(recognizer.pattern), 0), locate)


def _score_with_context(candidate: Column, wide: Column) -> Column:
    start, kind, end = (candidate["place"][name] for name in ("start", "kind", "end"))
    before = _substring_utf32(wide, greatest(start - CONTEXT_BEFORE, lit(0)), start)

    def evidence(nearby: Column) -> Column:
        def mentions(alternatives: str) -> Column:
            return nearby.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
            ).cast("int")

        support = (
            when(kind == number, mentions(each))
            for number, each in enumerate(SUPPORTING_WORDS.values())
        )
        return coalesce(*support) - mentions(OPPOSING_WORDS)

    shift = CONTEXT_WEIGHT * bind(
        concat_ws(" ", before, _substring_utf32(wide, end, end + CONTEXT_AFTER)),
        evidence,
    )
    score = F.round(greatest(lit(0.0), least(lit(1.0), candidate["score"] + shift)), 2)
    return make_struct(
        kind=get(lit(list(KINDS)), kind),
        start=start,
        end=end,
        score=score,
        core=candidate["core"],
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuild(known: Column) -> Column:
        wide, covered = known["wide"], known["covered"]

        def up_to_mark(span: Column, at: Column) -> Column:
            done = coalesce(get(covered, at - 1), lit(0))
            mark = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= done,
                concat(_substring_utf32(wide, done, span["start"]), mark),
            )

        return concat_ws(
            "",
            transform(spans, up_to_mark),
            _substring_utf32(wide, element_at(covered, -1), length(text)),
        )

    return bind(
        make_struct(
            wide=_encode_utf32(text), covered=prefix_scan(spans["end"], greatest)
        ),
        rebuild,
    )


def _encode_utf32(text: Column) -> Column:
    """The text at four bytes a code point. A substring of UTF-8 would be sought from the start every time."""
    return encode(text, "UTF-32")


def _substring_utf32(wide: Column, start: Column, end: Column) -> Column:
    return decode(
        concat(
            lit(codecs.BOM_UTF32_BE), substring(wide, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
