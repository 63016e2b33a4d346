"""Byte-level BPE with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.arrays import as_binary, as_lists, lengths_to_offsets
from zonepulse.llm.documents import document_id, sanitized_text
from zonepulse.llm.runtime import map_partitions, map_text_batches, ship_package

# The GPT-2 pre-tokenization pattern. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 14

# Safe chunk boundaries, which no SPLIT_PATTERN match or lookahead crosses: the start of whitespace, or
# punctuation after a letter or digit. The search runs in reverse to find the last boundary in a chunk.
_SAFE_BOUNDARY_REGEX = regex.compile(
    r"(?r)(?<=\S)[ \n]|(?<=[0-9A-Za-z\u3041-\u3096\u4e00-\u9fa5])[,.;:!?、。，]"
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: str, piece_chars: int = CHUNK_CHARS):
        self._rank_lines = Path(rank_file).read_bytes()
        self._piece_chars = piece_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token IDs. The result does not depend on how the text is chunked."""
        return np.concatenate(
            [np.array(token_ids, "<i4") for token_ids in self._encode_pieces(text)]
        )

    def _encode_pieces(self, text: str) -> Iterator[list[int]]:
        start = 0
        while len(text) - start > self._piece_chars:
            limit = start + self._piece_chars
            if boundary := _SAFE_BOUNDARY_REGEX.search(text, start + 1, limit):
                yield self._splitting.encode_ordinary(text[start : boundary.start()])
                start = boundary.start()
                continue
            # Pre-tokenize here because tiktoken's regex engine overflows its stack on very long matches.
            while start < limit:
                match = _SPLIT_REGEX.match(text, start)
                yield self._unsplit.encode_ordinary(match[0])
                start = match.end()
        yield self._splitting.encode_ordinary(text[start:])

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token IDs to raw bytes, which are invalid UTF-8 if the sequence starts or ends mid-character."""
        return self._splitting.decode_bytes(token_ids.tolist())


def broadcast_tokenizer(spark: SparkSession, rank_file: str) -> Broadcast:
    """Broadcast the tokenizer to the executors. The rank file only needs to exist on the driver."""
    ship_package(spark)
    return spark.sparkContext.broadcast(ByteBpe(rank_file))


def encode_documents(
    docs_df: DataFrame, rank_file: str, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary of little-endian 32-bit integers if ``packed`` is set. ``round_trip``
    adds a ``decoded`` column with the decoded bytes. Special token strings are encoded as ordinary text.
    Null or empty text yields no tokens, and long text is not truncated. Null document IDs and duplicate
    rows are preserved, other columns are dropped, and empty input yields no rows.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, rank_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        token_ids = [tokenizer.value.encode(text) for text in batch["text"].to_pylist()]
        offsets = lengths_to_offsets([len(row) for row in token_ids])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "token_ids": (as_binary if packed else as_lists)(
                np.concatenate(token_ids), offsets
            ),
        } | (
            {"decoded": [tokenizer.value.decode(row) for row in token_ids]}
            if round_trip
            else {}
        )

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_text_batches(
        docs_df.select(document_id(), sanitized_text()),
        encode_batch,
        schema + ", decoded binary" * round_trip,
    )


def decode_documents(tokens_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` array, returning ``doc_id`` and the ``decoded`` bytes.

    Null arrays decode to empty bytes and null elements are skipped. An out-of-vocabulary ID raises an error.
    """
    tokenizer = broadcast_tokenizer(tokens_df.sparkSession, rank_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        decoded = [
            tokenizer.value.decode(row.values.to_numpy()) for row in batch["ids"]
        ]
        return {"doc_id": batch["doc_id"], "decoded": decoded}

    token_ids = F.coalesce(F.array_compact("token_ids"), F.array()).alias("ids")
    input_df = tokens_df.select(document_id(), token_ids)
    return map_partitions(
        input_df,
        lambda batches: map(decode_batch, batches),
        "doc_id bigint, decoded binary",
    )
