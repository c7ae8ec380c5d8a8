import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
    split_words,
)
from tests.support import assert_same_rows
from tillhouse.llm.quality import evaluate_quality, profile_rules, run_cascade
from tillhouse.llm.quality_rules import METRIC_COLUMNS, RULES, Rule, measure

WORDS = generate_text(0, 60).split()
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "word_length": " ".join(word * 5 for word in WORDS),
    "symbols": "### ".join(WORDS),
    "duplicate_lines": "\nmenu\nhome\n".join(WORDS),
    "bullets": "\n- ".join(WORDS),
    "ellipses": "... ".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "digits": "123 ".join(WORDS),
    "letters": " = ".join(WORDS),
    "function_words": "ification ".join(WORDS) + "ification",
    "vocabulary": " ".join(np.random.default_rng(0).choice(WORDS[:8], 60)),
}


def plain_measures(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return dict(
        zip(
            METRIC_COLUMNS,
            [
                len(words),
                sum(map(len, words)),
                symbol_count,
                len(lines) - len(set(lines)),
                len(repeated_positions),
            ],
        )
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é#\t", "\n", " "]), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
@example(EDGE_CASE_TEXTS)
@settings(database=None, deadline=None, derandomize=True)
def test_metrics_match_python_reference(texts):
    actual = measure(pa.array(texts, pa.string())).drop_columns("text").to_pylist()
    assert actual == list(map(plain_measures, texts))


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    texts = pa.array([generate_text(1, 12), LOW_QUALITY_TEXTS[rule.name], LONG_TEXT])
    assert rule.rejects(measure(texts)).tolist() == [False, True, False]


def test_base_check_word_count_and_repetition_thresholds_are_inclusive():
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(
            f"1 2 3 4 5 {generate_text(2, filler_count)} 1 2 3 4 5"
            for filler_count in (40, 39)
        ),
    ]
    assert run_cascade(pa.array(texts), []).field("base_failed").to_pylist() == [
        True,
        False,
        False,
        True,
    ]


def test_cascade_is_order_independent_and_short_circuits_on_rejection():
    texts = pa.array([*LOW_QUALITY_TEXTS.values(), generate_text(1, 50), ""])
    batch_sizes = []
    spy_rule = Rule(
        "watcher", lambda batch: batch_sizes.append(len(batch)) or np.zeros(len(batch))
    )
    forward_result = run_cascade(texts, [*RULES, spy_rule])
    reverse_result = run_cascade(texts, RULES[::-1])
    assert forward_result.field("kept") == reverse_result.field(
        "kept"
    ) and batch_sizes == [1]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_delayed_word_count(cpu_seconds: float):
        def statistic(batch: pa.RecordBatch) -> np.ndarray:
            deadline = time.process_time() + cpu_seconds
            while time.process_time() < deadline:
                pass
            return batch["n_words"].to_numpy()

        return statistic

    rules = [
        Rule("idle", make_delayed_word_count(0)),
        Rule("strict but slow", make_delayed_word_count(0.2), low=100),
        Rule("lenient", make_delayed_word_count(0.01), low=30),
        Rule("strict", make_delayed_word_count(0.01), low=90),
    ]
    profiles = profile_rules(
        documents(spark, [generate_text(size, size) for size in range(10, 110)]), rules
    )
    expected = [
        ("strict", 0.8),
        ("lenient", 0.2),
        ("strict but slow", 0.9),
        ("idle", 0),
    ]
    assert [
        (profile.rule.name, profile.selectivity) for profile in profiles
    ] == expected


def test_evaluates_every_row_and_handles_empty_input(spark):
    result_df = evaluate_quality(
        make_docs_with_invalid_ids(spark).union(documents(spark, [LONG_TEXT]))
    ).select("doc_id", "n_words", "rejected_by")
    accepted_rows = [(doc_id, 30, None) for doc_id in (1, 1, 2, 2, None)]
    assert_same_rows(result_df, [*accepted_rows, (None, 0, "base"), (0, 60_000, None)])
    assert evaluate_quality(documents(spark, [])).isEmpty()
