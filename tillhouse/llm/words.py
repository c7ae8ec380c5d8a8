"""Vectorized tokenization of text batches, without creating a Python object per word.

Words, lines and n-grams are compared by 64-bit hashes.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)


def byte_class(byte_values) -> bytes:
    """Build a `bytes.translate` table that maps `byte_values` to 1 and all other bytes to 0."""
    return bytes(byte in byte_values for byte in range(256))


NON_ASCII = bytes(range(128, 256))
NON_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: one UTF-8 buffer of newline-terminated texts, and the byte offsets of their words."""

    buffer: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts into runs of `word_bytes`. `lower` lowercases ASCII only. A null text has no words."""
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", "\n"
        )
        data, text_bounds = Lists.from_binary(terminated, np.uint8)
        # The padding lets `hash_spans` read eight bytes from any position.
        buffer = data.tobytes() + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(buffer.translate(word_bytes), bool), prepend=False)
        )
        return cls(
            buffer, text_bounds, boundaries[0::2].copy(), boundaries[1::2].copy()
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text `i` contains words `bounds[i]` up to, but excluding, `bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> Lists:
        return Lists(self.hash_spans(self.starts, self.ends), self.bounds)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer bytes that match a `byte_class` table."""
        return np.frombuffer(self.buffer.translate(table), bool)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return np.add.reduceat(
            self.flags(table)[: self.text_bounds[-1]],
            self.text_bounds[:-1],
            dtype=np.int64,
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span in 8-byte chunks."""
        chunks = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        sizes = ends - starts
        hashes = (
            mix64(chunks[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunks)
        chunk_idx = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        offsets = starts[span_idx] + 8 * chunk_idx
        chunk_hashes = mix64(
            (chunks[offsets] & _PREFIX_MASKS[np.minimum(ends[span_idx] - offsets, 8)])
            + mix64(chunk_idx)
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the `width`-gram starting at each word, truncated at the end of its text, and flag complete ones."""
        word_hashes = np.concatenate([self.hashes.values, np.zeros(width, np.uint64)])
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.starts)
        )
        ngram_hashes = np.zeros(len(remaining), np.uint64)
        for offset in range(width):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += word_hashes[offset : offset + len(remaining)] * (
                remaining > offset
            )
        return mix64(ngram_hashes), remaining >= width
