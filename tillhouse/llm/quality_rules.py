"""Text quality metrics and the filter rules based on them."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import Lists, is_duplicated, mix64
from tillhouse.llm.words import NON_ASCII, NON_SPACE, Words, byte_class

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 5

_SYMBOLS = byte_class(b"#*$%&|<>")
_LETTERS = byte_class(string.ascii_letters.encode() + NON_ASCII)
_UPPERCASE_LETTERS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
# In UTF-8 every character has exactly one byte outside the continuation range 0x80 to 0xBF.
_WORD_CHARACTERS = byte_class(
    {byte for byte in range(256) if NON_SPACE[byte] and not 0x80 <= byte <= 0xBF}
)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(words.buffer, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    lines = Lists(
        words.hash_spans(starts, ends), np.searchsorted(ends, words.text_bounds)
    ).where(has_word)
    return lines.sizes - lines.distinct().sizes


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, is_complete = words.windows(_REPEAT_WINDOW)
    ngram_starts = np.flatnonzero(is_complete)
    text_salts = np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    duplicate_starts = ngram_starts[
        is_duplicated((ngram_hashes + text_salts)[ngram_starts])
    ]
    in_duplicate_ngram = np.zeros(len(ngram_hashes), bool)
    in_duplicate_ngram[np.add.outer(duplicate_starts, np.arange(_REPEAT_WINDOW))] = True
    return words.hashes.tally(in_duplicate_ngram)


def measure(texts: pa.Array) -> pa.RecordBatch:
    """Return each `text` with its `METRIC_COLUMNS`. Words are whitespace-delimited, and null text has none.

    `word_chars` counts the characters in words, `n_symbols` the occurrences of `#*$%&|<>`, `n_dup_lines`
    the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered by 5-grams
    that occur more than once in the text.
    """
    words = Words.of(texts)
    counts = (
        words.counts,
        words.count_bytes(_WORD_CHARACTERS),
        words.count_bytes(_SYMBOLS),
    )
    columns = [
        texts.fill_null(""),
        *counts,
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    ]
    return pa.record_batch(columns, names=["text", *METRIC_COLUMNS])


def fails_base_check(metrics: pa.RecordBatch) -> np.ndarray:
    """Flag texts with fewer than 10 words, or with more than 20% of their words in duplicate 5-grams."""
    word_counts = metrics["n_words"].to_numpy()
    return (word_counts < 10) | (
        100 * metrics["n_repeat_words"].to_numpy() > 20 * word_counts
    )


@dataclass(frozen=True)
class Rule:
    """A filter rule that rejects texts whose `statistic` is outside `[low, high]`.

    Expects rows from `measure` that have at least one word.
    """

    name: str
    statistic: Callable[[pa.RecordBatch], np.ndarray]
    low: float = -np.inf
    high: float = np.inf

    def rejects(self, metrics: pa.RecordBatch) -> np.ndarray:
        values = self.statistic(metrics)
        return (values < self.low) | (values > self.high)


def _per_word(rows: pa.RecordBatch, counts) -> np.ndarray:
    return np.asarray(counts) / rows["n_words"].to_numpy()


def _per_line(rows: pa.RecordBatch, counts) -> np.ndarray:
    return np.asarray(counts) / (pc.count_substring(rows["text"], "\n").to_numpy() + 1)


def _per_character(rows: pa.RecordBatch, char_class: bytes) -> np.ndarray:
    return (
        Words.of(rows["text"]).count_bytes(char_class) / rows["word_chars"].to_numpy()
    )


def _count_matches(rows: pa.RecordBatch, pattern: str) -> pa.Array:
    return pc.count_substring_regex(rows["text"], pattern)


def _alphabetic_word_ratio(rows: pa.RecordBatch) -> np.ndarray:
    words = Words.of(rows["text"])
    has_letter = np.logical_or.reduceat(words.flags(_LETTERS), words.starts)
    return _per_word(rows, Lists(words.starts, words.bounds).tally(has_letter))


def _short_word_ratio(rows: pa.RecordBatch) -> np.ndarray:
    """Return the fraction of words of up to 4 bytes, smoothed towards typical prose to reduce noise in short texts."""
    words = Words.of(rows["text"])
    return (
        Lists(words.starts, words.bounds).tally(words.ends - words.starts <= 4) + 3
    ) / (words.counts + 10)


def _vocabulary_richness(rows: pa.RecordBatch) -> np.ndarray:
    """Return Guiraud's index, distinct words / sqrt(total words), which does not decrease with text length."""
    return Words.of(rows["text"], lower=True).hashes.distinct().sizes / np.sqrt(
        rows["n_words"].to_numpy()
    )


# Most rules follow Rae et al., "Scaling Language Models" (2021), appendix A. All are language-agnostic.
RULES = (
    Rule(
        "word_length", lambda rows: _per_word(rows, rows["word_chars"]), low=2, high=14
    ),
    Rule("symbols", lambda rows: _per_word(rows, rows["n_symbols"]), high=0.2),
    Rule(
        "duplicate_lines", lambda rows: _per_line(rows, rows["n_dup_lines"]), high=0.5
    ),
    Rule(
        "bullets",
        lambda rows: _per_line(rows, _count_matches(rows, r"\n[ \t]*[-*•] ")),
        high=0.9,
    ),
    Rule(
        "ellipses",
        lambda rows: _per_word(rows, _count_matches(rows, r"\.\.\.|…")),
        high=0.1,
    ),
    Rule("capitals", lambda rows: _per_character(rows, _UPPERCASE_LETTERS), high=0.5),
    Rule("digits", lambda rows: _per_character(rows, _DIGITS), high=0.3),
    Rule("letters", _alphabetic_word_ratio, low=0.7),
    Rule("function_words", _short_word_ratio, low=0.05),
    Rule("vocabulary", _vocabulary_richness, low=1.5),
)
