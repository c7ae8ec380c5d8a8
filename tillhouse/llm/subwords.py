"""Subword tokenization with a `tokenizers` vocabulary, cached so each distinct word is encoded once per worker."""

import os
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Lists
from tillhouse.llm.words import Words, byte_class

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_WORDS_PER_CALL = 64
_ASCII_LETTERS = byte_class(string.ascii_letters.encode())


class _WordCache:
    """Fixed-size, direct-mapped cache from word hash to token ids. A slot collision evicts the existing entry."""

    def __init__(self, num_slots: int, capacity: int):
        self.hashes = np.zeros(num_slots, np.uint64)
        self.entries = np.zeros(num_slots, np.int32)
        self.ids = Lists(
            np.zeros(capacity, np.uint32), np.zeros(capacity + 1, np.int32)
        )
        self.used = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each word's token list in `ids`, or -1 on a cache miss."""
        slots = self._slots(hashes)
        return np.where(self.hashes[slots] == hashes, self.entries[slots], -1)

    def add(self, hashes: np.ndarray, token_ids: Lists) -> None:
        """Cache the token ids of distinct words, clearing the cache first if there is not enough space."""
        required_capacity = max(len(hashes), len(token_ids.values))
        if required_capacity > len(self.ids.values):
            return
        if max(self.used, self.ids.bounds[self.used]) + required_capacity > len(
            self.ids.values
        ):
            self.hashes[:], self.used = 0, 0
        offset = self.ids.bounds[self.used]
        self.ids.values[offset : offset + len(token_ids.values)] = token_ids.values
        self.ids.bounds[self.used : self.used + len(token_ids.bounds)] = (
            offset + token_ids.bounds
        )
        slots, first_indices = np.unique(self._slots(hashes), return_index=True)
        self.hashes[slots], self.entries[slots] = (
            hashes[first_indices],
            self.used + first_indices,
        )
        self.used += len(hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.hashes) - 1)


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial capitals and splitting off a trailing period or comma.

    This nearly halves the number of distinct words. Both rules apply only next to an ASCII letter, so they
    cannot affect Unicode normalisation.
    """
    words = Words.of(texts)
    data = np.frombuffer(words.buffer, np.uint8).copy()
    is_letter = words.flags(_ASCII_LETTERS)
    last_indices = words.ends - 1
    data[words.starts[is_letter[words.starts] & is_letter[words.starts + 1]]] |= ord(
        "a"
    ) - ord("A")
    to_split = np.flatnonzero(
        ((data[last_indices] == ord(".")) | (data[last_indices] == ord(",")))
        & is_letter[last_indices - 1]
    )
    starts = np.insert(words.starts, to_split + 1, last_indices[to_split])
    ends = np.insert(words.ends, to_split, last_indices[to_split])
    return Words(data.tobytes(), words.text_bounds, starts, ends)


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`. Null text is treated as empty.

    If the tokenizer ignores whitespace and case, encoding word by word gives the same result as encoding the
    whole text, so most words can be served from a cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bits: int = 22):
        self._arguments = (tokenizer_json, cache_bits)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._cache = _WordCache(1 << cache_bits, 2 << cache_bits)
        probe = pa.array(["One  small\ttest,\r\nIn 2 lines. "])
        self._splits = np.array_equal(
            self._encode_by_words(probe).values, self._encode_whole(probe).values
        )

    def __reduce__(self):
        """Exclude the cache when pickling."""
        return Encoder, self._arguments

    def encode(self, texts: pa.Array) -> Lists:
        return (
            self._encode_by_words(texts) if self._splits else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Lists:
        decoded_texts = (
            (raw or b"").decode(errors="replace")
            for raw in texts.cast(pa.binary()).to_pylist()
        )
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded_texts
        ]
        return Lists.from_arrow(pa.array(token_ids, pa.list_(pa.uint32())))

    def _encode_by_words(self, texts: pa.Array) -> Lists:
        words = _pretokenize(texts)
        entries = self._cache.find(words.hashes.values)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            words.hashes.values[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_indices]].tolist(),
            words.ends[misses[first_indices]].tolist(),
        )
        new_ids = self._encode_new(
            [words.buffer[start:end].decode(errors="replace") for start, end in spans]
        )
        cached_ids = self._cache.ids.take(entries[entries >= 0])
        self._cache.add(new_hashes, new_ids)

        take_indices = len(new_hashes) + np.cumsum(entries >= 0) - 1
        take_indices[misses] = inverse
        token_ids = Lists.concatenate([new_ids, cached_ids]).take(take_indices)
        return Lists(token_ids.values, token_ids.bounds[words.bounds])

    def _encode_new(self, words: list[str]) -> Lists:
        """Encode words in batches, using token offsets to map each token back to its word."""
        token_ids, list_offsets = [], [[0]]
        for batch in batched(words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            list_offsets.append(
                len(token_ids)
                + np.searchsorted([start for start, _ in encoded.offsets], word_ends)
            )
            token_ids += encoded.ids
        return Lists(np.array(token_ids, np.uint32), np.concatenate(list_offsets))


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an `Encoder` for the tokenizer file at `path` (default: `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`).

    Each worker reuses the encoder and its cache across tasks, and releases it on running a task that does not use it.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(
        Encoder(tokenizer_path.read_text(encoding="utf-8"))
    )
