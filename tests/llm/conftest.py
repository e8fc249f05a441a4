import base64
import os
from pathlib import Path

import pytest
import tiktoken

from touchline.llm.bpe import MULTILINGUAL_RANKS, SPLIT_PATTERN, Vocabulary
from touchline.llm.corpus import read_documents
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def stored_texts(spark, tables) -> dict[int, str]:
    return dict(read_documents(spark, tables).select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_encode():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
