import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from touchline.llm.queries import byte_pair_round_trip
from tests.llm.support import edge_case_rows
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import create_dataframe


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.string())).to_pylist()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("aeinst THE'slv\n\r\t\x0b\x1c\x85\xa0 0é9٣½!😀日本\x00́")
        ),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken(vocabulary, library_encode, texts):
    assert encode_texts(vocabulary, texts) == list(map(library_encode, texts))


def test_short_and_oversized_pieces_match_tiktoken(vocabulary, library_encode):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("theinaé", k=length)) for length in (*range(300), 5_000)
    ]
    texts += [char * length for char in "a =\n語" for length in (255, 256, 257, 20_001)]
    assert encode_texts(vocabulary, [*texts, "<|endoftext|>"]) == list(
        map(library_encode, [*texts, "<|endoftext|>"])
    )


def test_ties_merge_leftmost_and_whole_piece_match_bypasses_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"xyz": 300,
        b"bc": 257,
        b"ab": 258,
    }
    texts = ["aaa", "xyz", "xyzx", "abc"]
    expected = [[256, 97], [300], [120, 121, 122, 120], [97, 257]]
    reference = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert (
        encode_texts(Vocabulary(ranks), texts)
        == expected
        == list(map(reference.encode_ordinary, texts))
    )
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_rows_and_empty_input_round_trip(
    odd_docs, no_docs, vocabulary, library_encode
):
    expected = [
        (doc_id, library_encode(text), (text or "").encode())
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted_rows(decode(encode(odd_docs, vocabulary), vocabulary)), expected
    )
    assert decode(encode(no_docs, vocabulary), vocabulary).isEmpty()


def test_lists_with_unknown_token_id_decode_to_null(spark, vocabulary, library_encode):
    id_lists = [None, [], [-1], [5, 10**6], [5, None], library_encode("ok")]
    decoded_df = decode(
        create_dataframe(
            spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
        ),
        vocabulary,
    )
    assert [row[-1] for row in collect_sorted_rows(decoded_df)] == [
        None,
        b"",
        None,
        None,
        None,
        b"ok",
    ]


def test_round_trip_query_matches_tiktoken(spark, tables, stored_texts, library_encode):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library_encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in stored_texts.items()
    ]
    assert_same_rows(collect_sorted_rows(byte_pair_round_trip(spark, tables)), expected)
