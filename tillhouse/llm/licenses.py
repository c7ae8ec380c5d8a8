"""Finding license notices by an exact set-similarity join of text blocks with templates, in built-in functions only.

A block contains a template if it has a given share of the template's distinct words. The join follows
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with words ordered from
rare to common in the corpus, a match must share a word among the first few of both sets, and the
lengths and the positions of those words rule out most of the rest before any sets are compared.
"""

import re
import string
from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.corpus import deduplicate_by_id, text_or_empty
from tillhouse.llm.license_texts import PHRASES, TEMPLATES
from tillhouse.llm.tasks import repartition_if_small
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

LabelledTexts = Sequence[tuple[str, str]]

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_labelled_texts(texts: LabelledTexts) -> list[tuple[str, list[str]]]:
    split = [
        (label, re.findall(_WORD_PATTERN, text.encode().lower().decode()))
        for label, text in texts
    ]
    if not split or not all(words for _, words in split):
        raise ValueError(
            "there must be phrases and templates, each with at least one word"
        )
    return split


def _slice_words(start: Column, count: int) -> Column:
    """`count` of `words`, null past the end. Within a lambda, `slice` would copy the whole text for each call."""
    return transform(
        sequence(start, start + count - 1), lambda place: get("words", place)
    )


def _find_phrase_positions(phrase: list[str]) -> Column:
    """Every start of `phrase` in `words`. Only a text that has all its words is walked."""
    words, wanted = col("words"), lit(phrase)

    def starts_phrase(start: Column) -> Column:
        return (words[start] == phrase[0]) & (
            _slice_words(start, len(phrase)) == wanted
        )

    places = F.filter(sequence(lit(0), size(words) - 1), starts_phrase)
    possible = forall(wanted, lambda word: array_contains(words, word))
    return when(possible, places).otherwise(array().cast("array<int>"))


def _split_into_blocks(vocabulary: list[str], stride: int) -> Column:
    """The template words in each block of `2 * stride` words. Any passage of `stride` words lies whole in one."""
    last_start = greatest(size("words") - stride - 1, lit(0))
    starts = sequence(lit(0), last_start, lit(stride))
    wanted = lit(vocabulary)
    return transform(
        starts, lambda start: array_intersect(_slice_words(start, 2 * stride), wanted)
    )


def _scan_texts(
    docs: DataFrame, phrases: LabelledTexts, vocabulary: list[str], stride: int
) -> DataFrame:
    """The only pass over the texts: per document its phrase matches and its `blocks`."""
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    rows = repartition_if_small(docs).select(
        "doc_id", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("words")
    )
    matches = [
        struct(lit(label).alias("label"), _find_phrase_positions(words).alias("places"))
        for label, words in _tokenize_labelled_texts(phrases)
    ]
    found = F.filter(array(*matches), lambda match: size(match["places"]) > 0)
    places = flatten("found.places")
    return rows.withColumn("found", found).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        size(places).cast("long").alias("n_base"),
        array_min(places).cast("long").alias("first_word"),
        array_max(places).cast("long").alias("last_word"),
        array_sort(array_distinct("found.label")).alias("base_labels"),
        _split_into_blocks(vocabulary, stride).alias("blocks"),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of blocks that have them. No other word can add to an overlap."""
    frequencies = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))


def containment_join(
    blocks: DataFrame, templates: Sequence[set[str]], threshold: float
) -> DataFrame:
    """Every (`doc_id`, `block`, `template`) with a `containment` of at least `threshold`.

    `blocks` has `doc_id`, `block` and the distinct `words` that the block shares with any template.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    order = _sort_by_block_frequency(blocks, sorted(set().union(*templates)))
    rank_of = {word: rank for rank, word in enumerate(order, 1)}
    entries = []
    for number, words in enumerate(templates):
        ranks, needed = sorted(rank_of[word] for word in words), ceil(
            Fraction(str(threshold)) * len(words)
        )
        entries += [
            (rank, number, at, needed, ranks)
            for at, rank in enumerate(ranks[: len(ranks) - needed + 1])
        ]
    columns = "rank long, template int, template_at int, needed int, template_ranks array<long>"
    prefix_index = broadcast_if_small(
        create_literal_df(blocks.sparkSession, entries, columns)
    )
    prefix_words = sorted({order[entry[0] - 1] for entry in entries})

    ranks = array_sort(
        transform("words", lambda word: array_position(lit(order), word))
    )
    ranked = blocks.where(arrays_overlap("words", lit(prefix_words))).withColumn(
        "ranks", ranks
    )
    probes = ranked.select(
        "doc_id", "block", "ranks", posexplode_outer("ranks").alias("at", "rank")
    )
    long_enough = size("ranks") >= col("needed")
    in_prefix = col("at") <= size("ranks") - col("needed")
    hits = probes.join(prefix_index, "rank").where(long_enough & in_prefix)

    pairs = hits.groupBy(
        "doc_id", "block", "template", "needed", "ranks", "template_ranks"
    ).agg(
        F.count("*").alias("shared"),
        F.max("at").alias("at"),
        F.max("template_at").alias("template_at"),
    )
    still_possible = (
        least(size("ranks") - col("at"), size("template_ranks") - col("template_at"))
        - 1
    )
    overlap = size(array_intersect("ranks", "template_ranks"))
    matches = pairs.where(
        (col("shared") + still_possible >= col("needed")) & (overlap >= col("needed"))
    )
    return matches.select(
        "doc_id",
        "block",
        "template",
        (overlap / size("template_ranks")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.9,
    phrases: LabelledTexts = PHRASES,
) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Returns
    `doc_id` and `n_words`; for the phrases, the number of places `n_base`, the starts `first_word` and
    `last_word` (null without any) and the sorted `base_labels`; then `labels`, which adds those of the
    templates, `score`, the best containment (1 for a phrase, 0 for no match), and `spans`: the label,
    containment and word range of every block that matches a template.

    Null and empty texts have no words and no labels. Ids follow `corpus.identified`, other columns are
    ignored, and no rows give no rows.
    """
    labels, texts = zip(*_tokenize_labelled_texts(templates))
    vocabulary = sorted(set().union(*texts))
    stride = max(map(len, texts))
    scanned = materialize(
        _scan_texts(
            deduplicate_by_id(docs.select("doc_id", "text")),
            phrases,
            vocabulary,
            stride,
        )
    )
    blocks = scanned.select("doc_id", posexplode("blocks").alias("block", "words"))
    span = struct(
        (col("block") * stride).alias("start"),
        ((col("block") + 2) * stride).alias("end"),
        lit(list(labels))[col("template")].alias("label"),
        "containment",
    )
    matches = containment_join(blocks, [set(words) for words in texts], threshold)
    spans = matches.groupBy("doc_id").agg(array_sort(collect_set(span)).alias("spans"))

    rows = scanned.drop("blocks").join(spans, "doc_id", "left")
    within_text = transform(
        "spans", lambda found: found.withField("end", least(found["end"], "n_words"))
    )
    rows = rows.withColumn("spans", coalesce(within_text, array()))
    all_labels = array_sort(array_union("base_labels", "spans.label"))
    score = greatest(array_max("spans.containment"), (col("n_base") > 0).cast("double"))
    return rows.select(
        *rows.columns[:-1], all_labels.alias("labels"), score.alias("score"), "spans"
    )
