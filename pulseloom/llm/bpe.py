"""Byte-level BPE encoding and decoding of documents in map-only jobs."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pulseloom.llm.arrays import RaggedArray, lengths_to_offsets
from pulseloom.llm.pair_merging import PairMerger
from pulseloom.llm.pretokenizer import split_pieces
from pulseloom.llm.tasks import map_texts, prepare_workers


class Vocabulary:
    """A mapping of byte strings to ranks. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, token_ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in token_ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.token_ranks = token_ranks
        self._merger = PairMerger(token_ranks)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.token_ranks,)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            pairs = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, texts: Sequence[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the UTF-8 byte offset at which each token starts."""
        pieces, text_bounds = split_pieces(texts)
        pieces = pieces.dictionary_encode()
        unique_piece_tokens = self._merger.tokens_of(pieces.dictionary.to_pylist())
        piece_tokens = unique_piece_tokens.to_arrow().take(pieces.indices)

        # Drop each text's last token, which is the newline appended by `split_pieces`.
        bounds = piece_tokens.offsets.to_numpy()[text_bounds]
        flat_ids = np.delete(piece_tokens.values.to_numpy(), bounds[1:] - 1)
        ids = RaggedArray(flat_ids, bounds - np.arange(len(bounds)))
        starts = lengths_to_offsets(self._token_sizes.take(ids.values))
        offsets = starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)
        return ids.to_arrow(), RaggedArray(offsets, ids.bounds).to_arrow()

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        bounds = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(lists, b"")

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self.token_ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()


class Tokenizer:
    """A BPE tokenizer with a broadcast vocabulary. Each worker reuses its cache across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Encode each text and return `keep_cols` plus `token_ids` and `token_offsets`.

        The offsets map any token range back to its bytes in the text. There are no special tokens.
        Each input row, including duplicates, produces one output row, so empty input stays empty.
        Null or empty text produces empty arrays, long text is not truncated, and other columns are
        not read.
        """
        vocabulary = self._vocabulary
        schema = "token_ids array<int>, token_offsets array<int>"
        return map_texts(
            docs, lambda texts: vocabulary.value.encode(texts), schema, keep_cols
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids` into the `decoded` column, replacing it if it exists.

        The result is null if any id is null or unknown. It is binary rather than a string because
        a token range can end in the middle of a character.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode(token_ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(token_ids)

        return encoded_df.withColumn("decoded", decode("token_ids"))
