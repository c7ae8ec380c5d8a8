from collections import Counter

import pytest

from tests.llm.support import (
    LONG_TEXT,
    documents,
    generate_text,
    make_docs_with_invalid_ids,
)
from tests.support import assert_same_rows
from tillhouse.llm.language import (
    LanguageDictionaries,
    identify_language,
    learn_dictionaries,
)

# Alphabet for each synthetic language.
ALPHABETS = {"north": "aeinrstlo", "south": "aeukmpzö", "east": "абвгдеж"}


@pytest.fixture(scope="module")
def dictionaries(spark):
    languages = ["north"] * 2000 + ["south", "east"] * 100
    rows = [
        {"doc_id": i, "lang": lang, "text": generate_text(i, 60, ALPHABETS[lang])}
        for i, lang in enumerate(languages)
    ]
    invalid_rows = [
        {"doc_id": -1, "text": "no language"},
        {"doc_id": -2, "lang": "digits", "text": "123"},
        {"lang": "x"},
    ]
    return learn_dictionaries(
        documents(spark, rows + invalid_rows + rows[:1]), dictionary_bytes=16_000
    )


def test_dictionaries_have_equal_size_and_are_ordered_by_language_frequency(
    dictionaries,
):
    assert [
        (lang, len(content)) for lang, content in dictionaries.contents.items()
    ] == [(lang, 16_000) for lang in ("north", "east", "south")]


def test_dictionary_selects_words_by_document_frequency_regardless_of_partitioning(
    spark,
):
    texts = [generate_text(seed, 60) for seed in range(300)] + ["spam " * 5000]
    docs = documents(spark, [{"lang": "north", "text": text} for text in texts])
    trained_dicts = learn_dictionaries(docs, dictionary_bytes=3000)
    doc_frequencies = Counter(
        word.encode() for text in texts for word in set(text.split())
    )
    whole_words = trained_dicts.contents["north"].split()[1:]
    assert [doc_frequencies[word] for word in whole_words] == sorted(
        doc_frequencies.values()
    )[-len(whole_words) :]
    assert trained_dicts == learn_dictionaries(
        docs.repartition(7), dictionary_bytes=3000
    )


def test_passage_seen_once_in_training_does_not_determine_language(spark):
    passage = generate_text("notice", 150, "bcdfgh")
    rows = [
        {"lang": lang, "text": generate_text(i % 100, 30, ALPHABETS[lang])}
        for lang in ALPHABETS
        for i in range(200)
    ]
    trained_dicts = learn_dictionaries(
        documents(spark, [*rows, {"lang": "south", "text": passage}]),
        dictionary_bytes=8000,
    )
    assert (
        identify_language(
            documents(spark, [f"{generate_text(0, 30)} {passage}"]), trained_dicts
        )
        .first()
        .closest
        == "north"
    )


def test_learns_scripts_without_spaces_from_one_long_text_each(spark):
    scripts = {"round": "あいうえおかきく", "square": "アイウエオカキク"}
    rows = [
        {"lang": lang, "text": generate_text(0, 20_000, alphabet).replace(" ", "")}
        for lang, alphabet in scripts.items()
    ]
    unseen_docs = documents(
        spark,
        [
            generate_text(1, 10, alphabet).replace(" ", "")
            for alphabet in scripts.values()
        ],
    )
    result = identify_language(unseen_docs, learn_dictionaries(documents(spark, rows)))
    assert_same_rows(result.select("doc_id", "language"), enumerate(scripts))


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(
    spark, dictionaries
):
    languages = list(ALPHABETS) * 10
    texts = [
        generate_text(f"new {i}", 80, ALPHABETS[lang])
        for i, lang in enumerate(languages)
    ]
    docs = documents(
        spark, texts + [text.upper().replace(" ", "!! ") for text in texts]
    )
    assert_same_rows(
        identify_language(docs, dictionaries).select("doc_id", "language"),
        enumerate(languages * 2),
    )


def test_uses_full_text_and_returns_undetermined_for_texts_without_letters(
    spark, dictionaries
):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 3 🙂",
            f"{generate_text(0, 3000, ALPHABETS['south'])} {LONG_TEXT}",
        ],
    )
    result = identify_language(docs, dictionaries).selectExpr(
        "doc_id", "closest", "margin > 0"
    )
    assert_same_rows(
        result,
        [(0, "und", False), (1, "und", False), (2, "und", False), (3, "north", True)],
    )


def test_tie_ranks_more_common_language_first_but_returns_undetermined(spark):
    identical_dicts = LanguageDictionaries(
        dict.fromkeys(["common", "also"], generate_text(0, 500).encode())
    )
    assert_same_rows(
        identify_language(documents(spark, [generate_text(1, 50)]), identical_dicts),
        [(0, "common", 0.0, "und")],
    )


def test_handles_invalid_ids_empty_input_and_empty_training_set(spark, dictionaries):
    docs = make_docs_with_invalid_ids(spark)
    empty_docs = documents(spark, [])
    assert_same_rows(
        identify_language(docs, dictionaries).groupBy("closest").count(),
        [("north", 5), ("und", 1)],
    )
    assert_same_rows(
        identify_language(docs, learn_dictionaries(empty_docs))
        .groupBy("closest")
        .count(),
        [("und", 6)],
    )
    assert identify_language(empty_docs, dictionaries).isEmpty()
