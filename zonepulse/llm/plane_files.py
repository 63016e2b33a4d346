"""A compressed file format for token ids that supports random access.

Ids are split into fixed-size chunks. Each chunk is transposed into byte (or bit) planes, so that the same byte
(or bit) of every id is stored contiguously, and each plane is compressed as one zstandard frame. File layout:

    planes of chunk 0 | planes of chunk 1 | ... | index | size of the index (8 bytes, little-endian) | MAGIC

The index is zstandard-compressed JSON with the keys ``plane_bits`` (8 or 1), ``chunk_ids`` (ids per chunk),
``chunks`` (the compressed sizes of each chunk's planes, least significant first; planes above the chunk's
maximum id are omitted), ``doc_ids`` and ``lengths``.
"""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from zonepulse.llm.arrays import lengths_to_offsets

MAGIC = b"IDPLANE1"
_FOOTER_BYTES = 8 + len(MAGIC)


def split_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    shifted = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), plane_bits)
    )
    return [plane if plane_bits == 8 else np.packbits(plane & 1) for plane in shifted]


def join_planes(planes: list[np.ndarray], plane_bits: int, n_ids: int) -> np.ndarray:
    ids = np.zeros(n_ids, "<u4")
    for i, plane in enumerate(planes):
        ids |= (plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)).astype(
            "<u4"
        ) << i * plane_bits
    return ids


class PlaneWriter:
    """Streams documents to a file, buffering only the current partial chunk and the index."""

    def __init__(self, stream: pa.NativeFile, plane_bits: int, chunk_ids: int):
        self._stream = stream
        self._index = {
            "plane_bits": plane_bits,
            "chunk_ids": chunk_ids,
            "chunks": [],
            "doc_ids": [],
            "lengths": [],
        }
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.zeros(0, "<u4")
        self.n_docs = self.n_ids = 0

    def append(
        self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._index["doc_ids"] += doc_ids
        self._index["lengths"] += lengths.tolist()
        self.n_docs += len(doc_ids)
        self.n_ids += len(ids)
        self._pending = np.concatenate((self._pending, ids))
        while len(self._pending) >= self._index["chunk_ids"]:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._index["chunk_ids"]])
        frames = [
            self._compressor.compress(plane)
            for plane in split_planes(chunk, self._index["plane_bits"])
        ]
        self._stream.write(b"".join(frames))
        self._index["chunks"].append([len(frame) for frame in frames])

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        index = self._compressor.compress(json.dumps(self._index).encode())
        self._stream.write(index + len(index).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Reads arbitrary ranges of token ids from a file. ``doc_ids`` and ``offsets`` locate each document."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        index_end = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, index_end)
        if footer[8:] != MAGIC:
            raise ValueError("This is not a complete file of token ids.")
        index_size = int.from_bytes(footer[:8], "little")
        self._index = json.loads(
            self._decompress(file.read_at(index_size, index_end - index_size))
        )
        self._chunk_offsets = lengths_to_offsets(
            [sum(sizes) for sizes in self._index["chunks"]]
        )
        self.doc_ids = self._index["doc_ids"]
        self.offsets = lengths_to_offsets(self._index["lengths"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the ids in the range ``[start, end)``, fetching only the chunks that overlap it."""
        if not 0 <= start < end <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} up to {end}.")
        chunk_size = self._index["chunk_ids"]
        chunks = np.concatenate(
            [
                self._chunk(i)
                for i in range(start // chunk_size, (end - 1) // chunk_size + 1)
            ]
        )
        return chunks[start % chunk_size :][: end - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        bounds = lengths_to_offsets(self._index["chunks"][chunk_idx])
        chunk_size = self._index["chunk_ids"]
        compressed = self._file.read_at(bounds[-1], self._chunk_offsets[chunk_idx])
        planes = [
            np.frombuffer(self._decompress(compressed[start:end]), np.uint8)
            for start, end in pairwise(bounds)
        ]
        return join_planes(
            planes,
            self._index["plane_bits"],
            min(chunk_size, self.offsets[-1] - chunk_idx * chunk_size),
        )
