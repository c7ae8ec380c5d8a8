import random
from fractions import Fraction

import pytest

from tests.llm.support import (
    LONG_TEXT,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm.license_texts import TEMPLATES
from tillhouse.llm.licenses import containment_join, scan_licenses
from tillhouse.sources.literals import create_literal_df

BSD_TEMPLATE = dict(TEMPLATES)["bsd"]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(24)]
    templates = [
        set(words),
        *(set(rng.sample(words, size)) for size in (1, 2, 3, 5, 10, 10, 17)),
    ]
    blocks = [
        set(rng.choices(words, range(1, 25), k=rng.randrange(40))) for _ in range(300)
    ]
    rows = [(i // 3, i % 3, list(block)) for i, block in enumerate(blocks)]
    expected = [
        (i // 3, i % 3, template_id, len(block & template) / len(template))
        for i, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if len(block & template) >= Fraction(str(threshold)) * len(template)
    ]
    blocks_df = create_literal_df(
        spark, rows, "doc_id long, block int, words array<string>"
    )
    assert_same_rows(containment_join(blocks_df, templates, threshold), expected)


def test_license_phrases_match_consecutive_whole_words(spark):
    cases = {
        None: (0, 0, None, None, []),
        "": (0, 0, None, None, []),
        "See CC-BY, cc_by or the\nMIT   License.": (9, 3, 1, 7, ["cc-by", "mit"]),
        "gnu gnu general public license": (5, 1, 1, 1, ["gpl"]),
        "license apache": (2, 0, None, None, []),
        "summit license, MİT license, mit licenses, mit license": (
            7,
            0,
            None,
            None,
            [],
        ),
        f"{LONG_TEXT} Apache License": (60_002, 1, 60_000, 60_000, ["apache"]),
    }
    result = scan_licenses(documents(spark, cases)).drop("spans")
    assert_same_rows(
        result,
        [
            (i, *expected, expected[-1], float(expected[1] > 0))
            for i, expected in enumerate(cases.values())
        ],
    )


def test_detects_edited_and_rewrapped_notice_at_every_offset(spark):
    notice = (
        BSD_TEMPLATE.replace("permitted", "allowed").replace(", ", ",\n * ").upper()
    )
    texts = [
        f"{generate_text(offset, offset)} {notice} {generate_text(0, offset % 50)}"
        for offset in range(120)
    ]
    *full_notice_rows, truncated_row = sorted(
        scan_licenses(documents(spark, [*texts, BSD_TEMPLATE[:80]])).collect()
    )
    for row in full_notice_rows:
        assert (row.base_labels, row.labels, row.score) == ([], ["bsd"], 18 / 19)
        assert any(
            span.start <= row.doc_id and row.doc_id + 21 <= span.end <= row.n_words
            for span in row.spans
        )
    assert (truncated_row.labels, truncated_row.score, truncated_row.spans) == (
        [],
        0,
        [],
    )


def test_detects_notice_at_end_of_million_word_document(spark):
    result = scan_licenses(
        documents(spark, [f"{LONG_TEXT} cc by " * 17 + BSD_TEMPLATE])
    )
    assert_same_rows(result.select("n_base", "labels"), [(17, ["bsd", "cc-by"])])


def test_handles_invalid_ids_and_empty_input(spark):
    assert_same_rows(
        scan_licenses(make_docs_with_invalid_ids(spark)).select("doc_id", "n_words"),
        [(1, 30), (2, 30)],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
