"""Licence notice detection using conditional compression.

Windows of text around licence keywords are candidate blocks. Each block is compressed with every template as a
Zstandard raw dictionary: the more of a template it contains, the more bytes are saved. The templates with the largest
savings are aligned with the block word by word, and the resulting diff determines the match. Only texts that contain a
keyword leave the JVM, and no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, sort_array, when

from touchline.llm.batches import map_texts
from touchline.llm.corpus import select_ids_and_texts
from touchline.llm.expressions import sanitize_text
from touchline.llm.license_texts import Template, standard_templates

# Substrings used to prefilter texts. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights",
    "copyright",
    "permission",
    "redistribut",
    "unencumbered",
    "cc0",
    "cc by",
    "cc-by",
)

# Adding or removing one of these words changes a licence's meaning, as does changing a version number.
NEGATIONS = frozenset(
    {"not", "no", "non", "nor", "never", "neither", "cannot", "isn", "aren"}
)
VARIANTS = frozenset(
    {"commercial", "noncommercial", "sharealike", "noderivatives", "lesser", "affero"}
)
DECISIVE_WORDS = NEGATIONS | VARIANTS | {"without", "except", "only"}

# A template is a candidate for a block if it saves at least this fraction of the bytes it saves on its own text.
MIN_COMPRESSION_SAVING = 0.25

# Maximum fraction of a template's words that may differ in a notice. Short templates must therefore match exactly.
MAX_DIFFERENCE = 0.11

_NEGATION_WINDOW = 80
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")

# The lowest level that parses small inputs optimally. Below it, the savings on a short notice can be lost to rounding.
_COMPRESSION_LEVEL = 13

_NOTICES_SCHEMA = (
    "notices array<struct<license: string, start: long, end: long, saved_bytes: long, confirmed: boolean, "
    "differences: array<struct<expected: string, found: string>>>>"
)


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    confirmed: bool
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (),
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Scan the full text of each row for licence notices.

    Returns ``doc_id``, the ``notices`` ordered by start offset, and the sorted confirmed ``licenses``.

    Each notice has its ``license``, its ``start`` and exclusive ``end`` in code points, the ``saved_bytes`` and the
    ``differences`` from the template, ignoring case, punctuation and layout. It is not ``confirmed`` if a difference
    changes the meaning or a negation precedes it. Ties are broken by template order. A null or empty text has no
    notices. Null ids and duplicate rows are preserved. Other columns are ignored.
    """
    templates = list(templates) or standard_templates()
    keyword_pattern = "(?i)" + "|".join(
        re.escape(keyword).replace(r"\ ", r"\s+") for keyword in keywords
    )
    if unmatched_licenses := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.text)
    ]:
        raise ValueError(f"no cue leads to a template of {unmatched_licenses}")

    def scan_batch(texts: pa.Array) -> list[list[list[Notice]]]:
        scanner = _LicenseScanner(templates, keyword_pattern)
        return [[scanner.notices(text) for text in texts.to_pylist()]]

    prefiltered_df = select_ids_and_texts(docs).withColumn(
        "text", when(sanitize_text("text").rlike(keyword_pattern), col("text"))
    )
    confirmed_licenses = F.filter("notices", lambda notice: notice["confirmed"])[
        "license"
    ]
    return map_texts(prefiltered_df, scan_batch, _NOTICES_SCHEMA).withColumn(
        "licenses", sort_array(array_distinct(confirmed_licenses))
    )


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").replace("noderivs", "noderivatives")


def _build_compressor(words: Sequence[str] = ()) -> zstandard.ZstdCompressor:
    dictionary = (
        zstandard.ZstdCompressionDict(
            _to_padded_bytes(words), zstandard.DICT_TYPE_RAWCONTENT
        )
        if words
        else None
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _to_padded_bytes(words: Sequence[str]) -> bytes:
    """Encode and pad words, as Zstandard does not search the last eight bytes of a dictionary or input for matches."""
    return f" {' '.join(words)} ".encode() + bytes(8)


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], keyword_pattern: str):
        self._cue = re.compile(keyword_pattern)
        self._licenses = [template.license for template in templates]
        self._wordings = [
            [_normalize_word(word) for word in _WORD.findall(template.text)]
            for template in templates
        ]
        self._reach = round(max(map(len, self._wordings)) * (1 + MAX_DIFFERENCE))
        self._vocabulary = set().union(*self._wordings)
        self._unprimed = _build_compressor()
        self._primed = [
            _build_compressor(template_words) for template_words in self._wordings
        ]
        self._own_savings = [
            self._savings(template_words, [compressor])[0]
            for template_words, compressor in zip(self._wordings, self._primed)
        ]

    def notices(self, text: str) -> list[Notice]:
        spans = [match.span() for match in _WORD.finditer(text)]
        words = [_normalize_word(text[start:end]) for start, end in spans]
        results = []
        for block_start, block_end, next_block_start in self._blocks(text, spans):
            block = words[block_start:block_end]
            while notice := self._best_notice(block):
                block[notice.start : notice.end] = [""] * (notice.end - notice.start)
                word_start = block_start + notice.start
                word_end = block_start + notice.end
                if word_start < next_block_start:
                    words[word_start:word_end] = [""] * (word_end - word_start)
                    char_start = spans[word_start][0]
                    char_end = spans[word_end - 1][1]
                    confirmed = notice.confirmed and not _is_negated(
                        text[max(char_start - _NEGATION_WINDOW, 0) : char_start]
                    )
                    results.append(
                        notice._replace(
                            start=char_start, end=char_end, confirmed=confirmed
                        )
                    )
        return sorted(results, key=lambda notice: notice.start)

    def _blocks(
        self, text: str, spans: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the sliding windows of words that contain a keyword.

        Windows overlap by half, and each reports only the notices that start in its first half.
        """
        for start in range(0, len(spans), self._reach):
            end = min(start + 2 * self._reach, len(spans))
            if self._cue.search(text, spans[start][0], spans[end - 1][1]):
                yield start, end, start + self._reach

    def _savings(
        self, words: Sequence[str], compressors: Sequence[zstandard.ZstdCompressor]
    ) -> list[int]:
        """Return the bytes each compressor saves compared with using no dictionary.

        Out-of-vocabulary words are dropped: they cannot contribute savings, and encoding them would add noise.
        """
        block = _to_padded_bytes([word for word in words if word in self._vocabulary])
        baseline_size = len(self._unprimed.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in compressors
        ]

    def _best_notice(self, block: list[str]) -> Notice | None:
        """Return the notice for the aligned candidate with the most matching words, if any. Offsets are in words."""
        if not self._cue.search(" ".join(block)):
            return None
        savings = self._savings(block, self._primed)
        candidates = [
            index
            for index, saved_bytes in enumerate(savings)
            if saved_bytes >= MIN_COMPRESSION_SAVING * self._own_savings[index]
        ]
        best, best_score = None, 0
        for index in sorted(candidates, key=lambda index: -savings[index]):
            template_words = self._wordings[index]
            if len(template_words) > best_score and (
                alignment := _align(template_words, block)
            ):
                start, end, differences = alignment
                score = len(template_words) - _count_changed_words(differences)
                if score > best_score:
                    confirmed = not _changes_meaning(differences)
                    formatted_differences = [
                        (" ".join(expected), " ".join(found))
                        for expected, found in differences
                    ]
                    best = Notice(
                        self._licenses[index],
                        start,
                        end,
                        savings[index],
                        confirmed,
                        formatted_differences,
                    )
                    best_score = score
        return best


def _count_changed_words(differences: list[tuple[list[str], list[str]]]) -> int:
    return sum(max(len(expected), len(found)) for expected, found in differences)


def _align(
    template_words: list[str], block: list[str]
) -> tuple[int, int, list[tuple[list[str], list[str]]]] | None:
    """Align a template with ``block`` and return ``(start, end, differences)``, or None if too many words differ."""
    max_edits = int(MAX_DIFFERENCE * len(template_words))
    if len(set(template_words).difference(block)) > max_edits:
        return None
    longest = SequenceMatcher(
        None, block, template_words, autojunk=False
    ).find_longest_match()
    window_start = max(longest.a - longest.b - max_edits, 0)
    window = block[
        window_start : longest.a - longest.b + len(template_words) + max_edits
    ]
    matches = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()[:-1]
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    gap_starts = [
        (0, start),
        *((match.a + match.size, match.b + match.size) for match in matches),
    ]
    gap_ends = [*((match.a, match.b) for match in matches), (len(template_words), end)]
    gaps = [
        (template_words[a:next_a], window[b:next_b])
        for (a, b), (next_a, next_b) in zip(gap_starts, gap_ends)
    ]
    differences = [gap for gap in gaps if any(gap)]
    return (
        (window_start + start, window_start + end, differences)
        if _count_changed_words(differences) <= max_edits
        else None
    )


def _changes_meaning(differences: list[tuple[list[str], list[str]]]) -> bool:
    changed_words = {
        word for expected, found in differences for word in set(expected) ^ set(found)
    }
    has_number_change = any(
        all(any(word[:1].isdigit() for word in side) for side in difference)
        for difference in differences
    )
    return has_number_change or bool(changed_words & DECISIVE_WORDS)


def _is_negated(preceding_text: str) -> bool:
    """Return whether any of the three preceding words in the same sentence is a negation."""
    sentence = re.split(r"[.!?;:]|\n\s*\n", preceding_text)[-1]
    return not NEGATIONS.isdisjoint(_WORD.findall(sentence.lower())[-3:])
