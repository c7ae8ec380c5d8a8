"""Compression-based language identification: assign each text the language whose dictionary compresses it best.

Each dictionary holds the raw bytes of the language's words with the highest document frequency. Continuous text
would work less well: boilerplate shared by many documents matches as a whole and outweighs the surrounding words.
"""

import re
import string
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    struct,
    when,
)

from tillhouse.llm.corpus import text_or_empty, hash_to_uniform
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
    apply_text_udf,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import running_total
from tillhouse.sources.scratch import materialize, create_scratch_folder

UNDETERMINED = "und"
# A negative level stores unmatched bytes uncompressed. With entropy coding, a short match can cost more than
# its literal bytes, so the wrong dictionary could score best by producing no matches.
_COMPRESSION_LEVEL = -1
_MATCH_PARAMS = {"hash_log": 17, "min_match": 4}
# Compress in independent blocks, since a long text would otherwise act as its own dictionary.
_WORDS_PER_BLOCK = 1024
# Longer tokens, such as those in scripts without spaces, are split into multiple words.
_MAX_WORD_BYTES = 48
_WORD_PATTERN = re.compile(rb"\S{1,%d}" % _MAX_WORD_BYTES)
_WORDS_PER_FLUSH = 1 << 19
_MAX_MODEL_BYTES = 32 << 20
_IGNORED_BYTES = (string.punctuation + string.digits).encode()


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _tokenize(text: bytes) -> list[bytes]:
    """Split text into words, normalizing away case, punctuation, digits and spacing that would hide dictionary matches."""
    return _WORD_PATTERN.findall(
        text.decode(errors="replace").lower().encode().translate(None, _IGNORED_BYTES)
    )


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw compression dictionaries keyed by language, ordered from most to least common language."""

    contents: dict[str, bytes]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        for content in self.contents.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            params = zstandard.ZstdCompressionParameters.from_level(
                _COMPRESSION_LEVEL, dict_size=len(content), **_MATCH_PARAMS
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def compressed_sizes(self, text: bytes) -> list[int]:
        """Return the compressed size of `text` for each language.

        Words are deduplicated within each block, since repeats compress equally well in every language.
        """
        blocks = [
            b" ".join(dict.fromkeys(words))
            for words in batched(_tokenize(text), _WORDS_PER_BLOCK)
        ] or [b""]
        return [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]

    def closest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's best `language` and `margin`, the relative size reduction over the second best."""
        sizes = np.array(
            [
                self.compressed_sizes(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
        sorted_sizes = np.sort(sizes, axis=1)
        margins = (
            1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
            if len(self.contents) > 1
            else np.ones(len(texts))
        )
        languages = pa.array(list(self.contents)).take(sizes.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(margins)], ["language", "margin"]
        )


def _flush_counts(counts: dict[str, Counter]) -> Batches:
    while counts:
        language, word_counts = counts.popitem()
        yield pa.record_batch(
            {
                "lang": [language] * len(word_counts),
                "word": list(word_counts),
                "texts": list(word_counts.values()),
            }
        )


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    """Return the document frequency (`texts`) of each `word` per `lang`, pre-aggregating before the shuffle."""

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = defaultdict(Counter)
        for batch in iter_batch_slices(batches):
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            ):
                counts[language].update(set(_tokenize(text)))
            if sum(map(len, counts.values())) >= _WORDS_PER_FLUSH:
                yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    partial_counts = map_batches(
        repartition_if_small(labelled_docs),
        compute_partial_counts,
        "lang string, word binary, texts long",
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("texts").alias("texts"))


def learn_dictionaries(
    docs: DataFrame, dictionary_bytes: int = 64 << 10
) -> LanguageDictionaries:
    """Build a dictionary of up to `dictionary_bytes` per `lang` from the words with the highest document frequency.

    Ties are broken by word hash. Rows with a null language or no letters are skipped; all other rows
    are counted regardless of ID. Empty input produces no dictionaries.
    """
    if dictionary_bytes < 1:
        raise ValueError("a dictionary must hold at least one byte")
    labelled_docs = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    with create_scratch_folder(docs.sparkSession) as scratch:
        word_counts = materialize(
            _count_words(labelled_docs.where(isnotnull("lang") & _has_letter())),
            scratch,
        )
        frequency_tiers = word_counts.groupBy("lang", "texts").agg(
            F.sum(length("word") + 1).alias("size")
        )
        frequency_tiers = materialize(
            frequency_tiers.withColumn("rarity", -col("texts")), scratch
        )
        language_totals = frequency_tiers.groupBy("lang").agg(
            F.sum(col("size") * col("texts")).alias("total")
        )
        if language_totals.count() * dictionary_bytes > _MAX_MODEL_BYTES:
            raise ValueError("too many languages for dictionaries of this size")
        cumulative_sizes = running_total(
            frequency_tiers, ["lang"], "rarity", -floor(4 * log2("texts")), "size"
        )
        eligible_tiers = cumulative_sizes.withColumn(
            "room", dictionary_bytes - col("before")
        ).where(col("room") > 0)
        # Any number of words can tie at the cutoff, so downsample them to about twice the remaining capacity.
        candidates = lookup_join(
            word_counts,
            materialize(eligible_tiers, scratch),
            ["lang", "texts"],
            "inner",
        )
        candidates = candidates.where(
            hash_to_uniform("word") * col("size")
            < 2 * col("room") + 100 * _MAX_WORD_BYTES
        )
        ranked_words = sorted(
            candidates.select(
                "texts", -hash_to_uniform("word"), "lang", "word"
            ).collect()
        )
        words_by_language = {
            language: []
            for language, _ in language_totals.orderBy(desc("total"), "lang").collect()
        }
    # The compressor matches best against the end of a dictionary, so put the most frequent words last.
    for *_, language, word in ranked_words:
        words_by_language[language].append(word)
    return LanguageDictionaries(
        {
            language: b" ".join(words)[-dictionary_bytes:]
            for language, words in words_by_language.items()
        }
    )


def identify_language(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = 0.03
) -> DataFrame:
    """Return each row's `doc_id`, `closest` language, `margin` (0 to 1) and accepted `language`.

    `language` is `UNDETERMINED` when the margin is below `min_margin`, as with mixed-language or very short
    texts. Both language columns are `UNDETERMINED`, with margin 0, if the text is null or has no letters, or
    if there are no dictionaries. Ties go to the more common language. Rows are classified independently, so
    null and duplicate IDs pass through. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    fallback = best_match = struct(
        lit(UNDETERMINED).alias("language"), lit(0.0).alias("margin")
    )
    if dictionaries.contents:
        broadcast_dictionaries = spark.sparkContext.broadcast(
            LanguageDictionaries(dictionaries.contents)
        )
        best_match = apply_text_udf(
            spark,
            lambda texts: broadcast_dictionaries.value.closest(texts),
            "language string, margin double",
        )
    prediction = when(_has_letter(), best_match).otherwise(fallback)
    scored_docs = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", prediction.alias("best")
    )
    accepted_language = when(
        col("best.margin") >= min_margin, col("best.language")
    ).otherwise(UNDETERMINED)
    return scored_docs.select(
        "doc_id",
        col("best.language").alias("closest"),
        "best.margin",
        accepted_language.alias("language"),
    )
