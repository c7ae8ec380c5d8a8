import os
import random
from collections import defaultdict
from functools import cache
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, floor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm.bins import best_fit_decreasing, place, reduce_by_dominance
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.subwords import DEFAULT_VOCABULARY


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int, free_space: int = 0) -> int:
    """Return the minimum number of bins by brute-force search over all item orderings."""
    bin_counts = []
    for index, length in enumerate(lengths):
        remaining = lengths[:index] + lengths[index + 1 :]
        needs_new_bin = length > free_space
        bin_counts.append(
            needs_new_bin
            + fewest_bins(
                remaining,
                capacity,
                (capacity if needs_new_bin else free_space) - length,
            )
        )
    return min(bin_counts, default=0)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(1), set()
    for _ in range(600):
        lengths = sorted(
            rng.randint(rng.choice([1, 5]), 19) for _ in range(rng.randint(1, 9))
        )
        fixed_bins, remaining = reduce_by_dominance(lengths, 30)
        assert sorted(sum(fixed_bins, remaining)) == lengths and all(
            sum(contents) <= 30 for contents in fixed_bins
        )
        assert len(fixed_bins) + fewest_bins(
            tuple(sorted(remaining)), 30
        ) == fewest_bins(tuple(lengths), 30)
        fixed_bin_sizes |= set(map(len, fixed_bins))
    assert fixed_bin_sizes == {1, 2, 3}


def test_reduction_leaves_items_unassigned_when_dominance_is_unproven():
    fixed_bins, remaining = reduce_by_dominance([100, 95, 60, 40, *[11] * 12], 100)
    assert fixed_bins == [[100], [95], [60, 40]] and remaining == [11] * 12


def test_best_fit_chooses_tightest_bin_over_first_available():
    assert best_fit_decreasing([1, 4, 5, 7], 10) == [[7], [5, 4, 1]]


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        place([11], 10)


def test_packs_every_token_once_with_near_optimal_sequence_count(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, seed % 90) for seed in range(900)]
    pieces = pack_documents(
        documents(spark, texts), capacity=256, shard_pieces=1000
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(pieces.collect()):
        assert row.start == 256 * row.piece == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    pieces.unpersist()

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    num_tokens = sum(map(len, expected))
    assert tokens_by_doc == dict(enumerate(expected))
    assert (
        sum(map(len, sequences.values())) == num_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= 1.01 * ceil(num_tokens / 256)


def test_sequence_ids_follow_phase_order(spark):
    docs = documents(spark, ["some text"] * 3000)
    pieces = pack_documents(
        docs, capacity=64, phase=floor(col("doc_id") / 1000), shard_pieces=100
    )
    phases = [row.doc_id // 1000 for row in pieces.orderBy("sequence_id").collect()]
    assert (
        set(phases[:900]) == {0}
        and set(phases[1100:1900]) == {1}
        and set(phases[2100:]) == {2}
    )


def test_packs_duplicate_rows_and_null_ids_and_handles_empty_input(spark):
    docs = make_docs_with_invalid_ids(spark)
    assert_same_rows(pack_documents(docs).select("doc_id"), docs.select("doc_id"))
    assert pack_documents(documents(spark, [])).isEmpty()
