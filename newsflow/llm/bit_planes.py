"""Token shard format: blocks of token ids are transposed into planes, and each plane is compressed with zstandard.

High-order planes are nearly constant and low-order ones nearly random, so they compress much better separately::

    shard     = chunk ... , chunk index, document index, trailer
    chunk     = one zstandard frame per plane, lowest first, of ``block_size`` ids (the last chunk may have fewer)
    plane     = byte k of every id (8 bits per plane), or bit k of every id, packed (1 bit per plane)
    chunk index    = the end offset of every frame, as int64
    document index = (doc_id int64, has_id bool, n_tokens int64) for every document, in order
    trailer   = ``TRAILER``

Ids are 32 bits wide, an all-zero plane takes no bytes, and all numbers are little-endian.
"""

import io
import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"PLANES01"
# Trailer fields: block size, bits per plane, chunk count, document count and ``MAGIC``.
TRAILER = "<qqqq8s"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_ID_BITS = 32


def encode_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token ids into one row of bytes per plane, least significant plane first."""
    columns = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, _ID_BITS // 8)
    if plane_bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    return np.ascontiguousarray(columns.T)


def decode_planes(planes: np.ndarray, plane_bits: int, n_tokens: int) -> np.ndarray:
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_tokens), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view("<u4").ravel()


class ShardWriter:
    """Appends documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(self, stream: BinaryIO, block_size: int, plane_bits: int, level: int):
        self._stream = stream
        self._block_size = block_size
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.zeros(0, "<u4")
        self._frame_sizes = []
        self._documents = []

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(documents.tobytes())
        self._waiting = np.append(self._waiting, ids)
        while len(self._waiting) >= self._block_size:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        document_index = b"".join(self._documents)
        counts = (
            len(self._frame_sizes) * self._plane_bits // _ID_BITS,
            len(document_index) // DOCUMENT.itemsize,
        )
        self._stream.write(
            np.cumsum(self._frame_sizes, dtype="<i8").tobytes() + document_index
        )
        self._stream.write(
            struct.pack(TRAILER, self._block_size, self._plane_bits, *counts, MAGIC)
        )

    def _write_chunk(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_size],
            self._waiting[self._block_size :],
        )
        planes = encode_planes(block, self._plane_bits)
        frames = [
            self._compressor.compress(plane) if plane.any() else b"" for plane in planes
        ]
        self._frame_sizes += map(len, frames)
        self._stream.write(b"".join(frames))


class ShardReader:
    """Random-access reader for a seekable shard. It does not need Spark, so training loaders can use it directly."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(-struct.calcsize(TRAILER), os.SEEK_END)
        self._block_size, self._plane_bits, n_chunks, n_documents, magic = (
            struct.unpack(TRAILER, stream.read())
        )
        if magic != MAGIC:
            raise ValueError("This is not a finished token shard.")
        self._planes = _ID_BITS // self._plane_bits
        stream.seek(
            trailer_offset
            - n_documents * DOCUMENT.itemsize
            - 8 * n_chunks * self._planes
        )
        self._frame_offsets = np.append(
            0, np.frombuffer(stream.read(8 * n_chunks * self._planes), "<i8")
        )
        self.documents = np.frombuffer(
            stream.read(n_documents * DOCUMENT.itemsize), DOCUMENT
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that contain them."""
        first_chunk = start // self._block_size
        chunks = [
            self._chunk(i)
            for i in range(first_chunk, -(-min(end, self.n_tokens) // self._block_size))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[
            start - first_chunk * self._block_size :
        ][: end - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        n_tokens = min(self._block_size, self.n_tokens - chunk_idx * self._block_size)
        offsets = self._frame_offsets[
            chunk_idx * self._planes : (chunk_idx + 1) * self._planes + 1
        ].tolist()
        self._stream.seek(offsets[0])
        frames = io.BytesIO(self._stream.read(offsets[-1] - offsets[0]))
        planes = np.zeros(
            (self._planes, -(-n_tokens * self._plane_bits // 8)), np.uint8
        )
        for plane, frame_size in zip(planes, np.diff(offsets)):
            if frame_size:
                plane[:] = np.frombuffer(
                    self._decompressor.decompress(frames.read(frame_size)), np.uint8
                )
        return decode_planes(planes, self._plane_bits, n_tokens)
