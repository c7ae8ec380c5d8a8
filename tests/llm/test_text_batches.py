"""Test the vectorised text helpers against pure Python reference implementations."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    make_docs_with_invalid_ids,
    split_words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.corpus import deduplicate_by_id, sample
from tillhouse.llm.subwords import DEFAULT_VOCABULARY, Encoder
from tillhouse.llm.tasks import iter_text_slices
from tillhouse.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é \t\n ", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None, derandomize=True)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(lower_ascii(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.values, strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hashes_depend_on_every_character_position():
    words = ["x" * position + "y" + "x" * (40 - position) for position in range(41)]
    assert len(set(Words.of(pa.array(words)).hashes.values)) == 41


def test_slices_preserve_text_boundaries_and_order():
    slices = [
        text_slice.to_pylist()
        for text_slice in iter_text_slices(pa.array(EDGE_CASE_TEXTS * 3))
    ]
    assert len(slices) > 1 and sum(slices, []) == EDGE_CASE_TEXTS * 3


@pytest.mark.parametrize(
    ("name", "cache_bits"),
    [("word_bpe_49k", 16), ("word_bpe_49k", 7), ("byte_bpe_50k", 16)],
)
def test_encoder_matches_tokenizer_regardless_of_cache_size(name, cache_bits):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, cache_bits)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in [
        [None],
        EDGE_CASE_TEXTS[:-1],
        *([generate_text(seed % 7, 40)] for seed in range(20)),
        EDGE_CASE_TEXTS[:-1],
    ]:
        actual = encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_case_and_trailing_punctuation_folding_preserves_token_ids():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text(
        encoding="utf-8"
    )
    rng = random.Random(0)
    fragments = [
        *"JAs'.,!1  \nİΣ\u030c\u00a0\u2003\x1c",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        Encoder(tokenizer_json).encode(pa.array(texts)).to_arrow().to_pylist()
        == expected
    )


def test_deduplicate_by_id_is_order_independent(spark):
    docs_df = make_docs_with_invalid_ids(spark)
    deduplicated_rows = collect_sorted_rows(deduplicate_by_id(docs_df))
    assert [row[0] for row in deduplicated_rows] == [1, 2]
    assert deduplicated_rows == collect_sorted_rows(
        deduplicate_by_id(docs_df.orderBy("text", ascending=False))
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, ["text"] * 2000).select("doc_id")
    sampled_rows = collect_sorted_rows(sample(docs_df, 50))
    assert len(sampled_rows) == 50 and sampled_rows == collect_sorted_rows(
        sample(docs_df.repartition(7), 50)
    )
