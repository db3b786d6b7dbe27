"""Test the BPE tokenizer against the pre-tokenization regex and tiktoken, using synthetic text."""

import hashlib
import os
import random
import struct
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from pulseloom.llm.bpe import Vocabulary
from pulseloom.llm.pretokenizer import split_pieces
from pulseloom.llm.queries import RANK_FILE, bpe_round_trip, load_tokenizer
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_vocabulary_and_encoding(
    name: str = RANK_FILE,
) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return vocabulary, tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=vocabulary.token_ranks, special_tokens={}
    )


def test_split_pieces_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'sler1! \n", repeat=n)
    ]
    pieces, bounds = split_pieces(texts)
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
        assert pieces[start : end - 1] == regex.findall(PATTERN, text)


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(rank_file):
    vocabulary, reference = load_vocabulary_and_encoding(rank_file)
    rng = random.Random(1)
    snippets = [*"'sStmd  \n\t\r\x1c\x85 　é漢🙂²٣́_-", "'ll", "'ve", " the", "2026"]
    texts = ["".join(rng.choices(snippets, k=rng.randrange(40))) for _ in range(3000)]
    unicode_sample = [
        chr(code) for code in range(0, 0x33000, 3) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        "'s".join(unicode_sample),
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 5000,
        "=" * 5001,
    ]

    ids, offsets = vocabulary.encode(texts)
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
    for row_ids, row_offsets in zip(ids.to_pylist(), offsets.to_pylist()):
        token_lengths = map(len, reference.decode_tokens_bytes(row_ids))
        assert row_offsets == list(accumulate(token_lengths, initial=0))[:-1]


def test_null_and_unknown_ids_decode_to_null():
    ids = pa.array(
        [[0], None, [], [0, None], [-1], [10**6], [0, 0]], pa.list_(pa.int32())
    )
    decoded = load_vocabulary_and_encoding()[0].decode(ids.slice(1))
    assert decoded.to_pylist() == [None, b"", None, None, None, b"!!"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_documents_round_trip(spark):
    tokenizer = load_tokenizer(spark)
    rows = make_edge_case_documents()
    encoded = tokenizer.encode(with_conflicting_columns(documents(spark, rows)))
    decoded = tokenizer.decode(encoded).select("doc_id", col("decoded").cast("string"))
    assert_same_rows(decoded, [(row["doc_id"], row["text"] or "") for row in rows])


def test_query_hashes_token_ids_and_bytes_without_shuffle(spark, sample_corpus, capsys):
    def build_expected_row(row):
        ids = reference.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    reference = load_vocabulary_and_encoding()[1]
    result = bpe_round_trip(spark, sample_corpus)
    assert_same_rows(
        result, list(map(build_expected_row, read_stored_rows(sample_corpus)))
    )
    assert "Exchange" not in get_query_plan(result, capsys)
