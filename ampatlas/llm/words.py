"""Vectorised word tokenisation for batches of UTF-8 texts, with no per-word Python loop."""

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ampatlas.llm.arrays import segment_indices, offsets, splitmix64

WHITE_SPACE = r"[\x20\x09-\x0D]"
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bytes of text a task processes at a time. The working arrays use about 40 times as much memory.
CHUNK_BYTES = 4 * 2**20

_ROW_BYTES = 64
_LONG_WORD = 64
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(token_pattern: str, lower: bool) -> bytes:
    """Build a table that maps bytes not matching `token_pattern` to spaces, after optionally lower-casing A-Z."""
    codes = bytes(range(256)).lower() if lower else bytes(range(256))
    return bytes(code if re.match(token_pattern, chr(code)) else 0x20 for code in codes)


WHITESPACE_TOKEN_TABLE = _build_translation_table(WHITESPACE_TOKEN_PATTERN, lower=False)
LOWER_WHITESPACE_TOKEN_TABLE = _build_translation_table(
    WHITESPACE_TOKEN_PATTERN, lower=True
)
LOWER_ALNUM_TOKEN_TABLE = _build_translation_table(ALNUM_TOKEN_PATTERN, lower=True)


def chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `limit` bytes of `text`, without splitting any text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_offsets = offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        row_offsets, row_offsets[start] + limit - buffered_bytes
                    )
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes = buffered_bytes + row_offsets[stop] - row_offsets[start]
            start = stop
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def combine_hashes(hashes: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine word hashes into sequence hashes, given one array per word position."""
    hashes = iter(hashes)
    combined = next(hashes) + np.uint64(seed)
    for word_hashes in hashes:
        combined *= _GOLDEN_GAMMA
        combined += word_hashes
    return splitmix64(combined)


class TokenisedTexts:
    """A batch of tokenised texts, with words indexed consecutively across the batch. Null texts have no words.

    Attributes:
        counts: The number of words in each text.
        bounds: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        self._bytes = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(
            translation_table
        )
        self._origins = offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        is_word_byte = np.frombuffer(self._bytes, np.uint8) != 0x20
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(offsets(self._lengths)),
            pa.py_buffer(self._bytes.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._lengths), buffers)

    def _eights(self) -> np.ndarray:
        """Return a view of the eight bytes at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words at least `prefix_bytes` long. `prefix_bytes` must be <= 8."""
        word_indices = np.flatnonzero(self._lengths >= prefix_bytes)
        return word_indices, splitmix64(
            self._eights()[self._starts[word_indices]] & _LOW_BYTE_MASKS[prefix_bytes]
        )

    def hashes(self) -> np.ndarray:
        """Return a deterministic, platform-independent 64-bit hash of every word."""
        blocks = self._eights()
        starts = self._starts
        lengths = self._lengths
        hashes = lengths.astype(np.uint64) * _GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, min(lengths.max(initial=0), _LONG_WORD), 8):
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = np.flatnonzero(lengths > offset + 8)
        for i in np.flatnonzero(lengths > _LONG_WORD):
            word_bytes = self._bytes[starts[i] : starts[i] + lengths[i]]
            hashes[i] = int.from_bytes(
                hashlib.blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes

    def windows(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signed hash, text index and start position of every sliding window of `width` words in each text.

        With `short_texts`, a text with at least one but fewer than `width` words produces a single window.
        """
        hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        min_windows = np.minimum(self.counts, int(short_texts))
        rows, positions = segment_indices(
            np.maximum(self.counts - width + 1, min_windows)
        )
        keys = combine_hashes(
            hashes[shift : shift + self.bounds[-1]] for shift in range(width)
        )
        short_rows = np.flatnonzero((min_windows > 0) & (self.counts < width))
        starts = self.bounds[short_rows]
        keys[starts] = combine_hashes(
            hashes[starts + shift] * (shift < self.counts[short_rows])
            for shift in range(width)
        )
        return keys[self.bounds[rows] + positions].view(np.int64), rows, positions

    def byte_range(self, row: int, first_word: int, end_word: int) -> tuple[int, int]:
        """Return the UTF-8 byte offsets of the word span [`first_word`, `end_word`) within the text at `row`."""
        first_word = self.bounds[row] + first_word
        last_word = self.bounds[row] + end_word - 1
        return (
            self._starts[first_word] - self._origins[row],
            self._starts[last_word] + self._lengths[last_word] - self._origins[row],
        )
