"""Unigram log-probability scores, used as a baseline for language model scores."""

from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log2, size

from tillhouse.llm.corpus import deduplicate_by_id, text_or_empty
from tillhouse.llm.key_counts import count_keys
from tillhouse.llm.tasks import (
    Batches,
    iter_batch_slices,
    map_batches,
    repartition_if_small,
)
from tillhouse.llm.words import Words
from tillhouse.sources.scratch import materialize, create_scratch_folder


def _score_common_words(
    docs: DataFrame, common_counts: pa.Table, smoothing: float
) -> DataFrame:
    """Score each document's common words using a broadcast lookup table.

    `gain` is their log10 likelihood ratio over unseen words, and `rare` lists the hashes of the remaining words.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (common_counts["key"].to_numpy(), common_counts["count"].to_numpy())
    )

    def score_batches(batches: Batches) -> Batches:
        keys, counts = broadcast_counts.value
        vocab = pd.Index(keys)
        gains = np.append(np.log10(1 + counts / smoothing), 0)
        for batch in iter_batch_slices(batches):
            word_hashes = Words.of(batch["text"], lower=True).hashes
            vocab_indices = vocab.get_indexer(word_hashes.values.view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_hashes.sizes,
                    "gain": np.bincount(
                        word_hashes.owners, gains[vocab_indices], len(batch)
                    ).astype(np.float64),
                    "rare": word_hashes.where(vocab_indices < 0).to_arrow(),
                }
            )

    return map_batches(
        repartition_if_small(docs),
        score_batches,
        "doc_id long, n_words long, gain double, rare array<long>",
    )


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Score `docs` with an additively smoothed unigram model fitted on all of `train_docs`.

    Tokens are whitespace-delimited words with A-Z lowercased, plus one end-of-text token per document. Returns
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`, the log10
    probability. At most `broadcast_words` of the most frequent words are broadcast, which keeps hot keys
    from skewing the join that looks up the remaining words.

    Null text is treated as empty. If `train_docs` is empty, every score is 0. Ids are handled by
    `corpus.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    num_end_tokens = train_docs.count()
    with create_scratch_folder(docs.sparkSession) as scratch:
        counts = materialize(
            count_keys(
                train_docs, lambda texts: Words.of(texts, lower=True).hashes.values
            ),
            scratch,
        )
        freq_bucket = floor(4 * log2("count"))
        histogram = counts.groupBy(freq_bucket.alias("level")).agg(
            count("*").alias("words"), F.sum("count").alias("tokens")
        )
        histogram = sorted(histogram.collect(), reverse=True)
        total_tokens = num_end_tokens + sum(row.tokens for row in histogram)
        vocab_size = (num_end_tokens > 0) + sum(row.words for row in histogram)
        cutoff_index = np.searchsorted(
            np.cumsum([row.words for row in histogram]), broadcast_words, "right"
        )
        is_rare = freq_bucket <= (
            histogram[cutoff_index].level if cutoff_index < len(histogram) else -1
        )

        common_scores = materialize(
            _score_common_words(docs, counts.where(~is_rare).toArrow(), smoothing),
            scratch,
        )
        rare_df = common_scores.select("doc_id", explode("rare").alias("key")).join(
            counts.where(is_rare), "key"
        )
        rare_df = rare_df.groupBy("doc_id").agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
        num_tokens = col("n_words") + 1
        unseen_log_prob = log10(
            smoothing / (total_tokens + smoothing * (vocab_size + 1))
        )
        gain = col("gain") + col("rare_gain") + log10(1 + num_end_tokens / smoothing)
        scores = common_scores.select(
            "doc_id", "n_words", "gain", size("rare").alias("n_rare")
        )
        scores = scores.join(rare_df, "doc_id", "left").fillna(
            0, ["rare_known", "rare_gain"]
        )
        return materialize(
            scores.select(
                "doc_id",
                num_tokens.alias("n_tokens"),
                (
                    col("n_words")
                    - col("n_rare")
                    + col("rare_known")
                    + int(num_end_tokens > 0)
                ).alias("n_known"),
                lit(total_tokens).cast("long").alias("train_tokens"),
                (num_tokens * unseen_log_prob + gain).alias("base_score"),
            )
        )
