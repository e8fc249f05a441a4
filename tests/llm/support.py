"""Small test corpora. All texts in this directory, including addresses, numbers and keys, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from touchline.llm.corpus import SCHEMAS
from tests.support.frames import create_dataframe, physical_plan

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row size hash key digest block bucket place rule kept score spans ids words identity origin target "
    "n_words n_tokens component_id fingerprint notices weight quality _band"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_paragraphs(text: str | None) -> list[str]:
    """Split on newlines, then scan each line and split where a sentence ends 200+ characters into a paragraph."""
    whitespace, paragraphs = " \t\r\x0b\x0c", []
    for line in (text or "").split("\n"):
        start = 0
        for i, char in enumerate(line):
            ends_sentence = (
                char in "。！？" or char in ".!?" and line[i + 1 : i + 2] in whitespace
            )
            if i == start and char in whitespace:
                start += 1
            elif i + 1 == len(line) or ends_sentence and i + 1 - start >= 200:
                paragraphs.append(line[start : i + 1].rstrip(whitespace))
                start = i + 1
    return paragraphs


def prose(seed: object, count: int) -> str:
    """Generate ``count`` synthetic words, grouped into sentences and lines."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne su ta ri po an el ör és".split()
    words = ("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count))
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def junk(seed: int, count: int) -> str:
    """Generate low-quality text: symbol-heavy, uppercase or pipe-delimited, depending on the seed."""
    words = split_words(prose(seed, count))
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " | ".join(words),
    ][seed % 3]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, *(rest or [None]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return create_dataframe(spark, full_rows, SCHEMAS["documents"])


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_dataframe(spark, list(rows), SCHEMAS["labels"])


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank and very long texts; duplicate texts, rows and IDs."""
    normal_text = prose("ordinary", 80)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, normal_text, "b"),
        (4, normal_text, "b"),
        (5, normal_text, None),
        (6, prose("first", 70), "a"),
        (6, prose("second", 70), "b"),
        (None, prose("nameless", 60), None),
        (None, None, None),
        (7, prose("long", 120_000), "b"),
        (8, "Zwölf 😀 \x00 日本語 x", "é"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")),
        "odd.name": create_map(lit(1), "lang"),
    }
    return docs.withColumns(extra_columns)


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df)))
