"""Predefined queries over a data directory containing the `documents`, `labels` and `pages` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
)

from tillhouse.llm import (
    exact_dedup,
    jaccard,
    language,
    licenses,
    lm_scoring,
    mixing,
    packing,
    quality,
    toxicity,
    warc,
)
from tillhouse.llm.corpus import held_out, deduplicate_by_id, read_table
from tillhouse.llm.unigrams import unigram_scores
from tillhouse.sources.scratch import create_scratch_folder

# Weight at the start, the middle and the end of training. The means are 3, 1 and 2: the first source
# ramps up, the second decays, and the third peaks halfway.
CURRICULUM = ((2, 3, 4), (1.5, 1, 0.5), (1, 3, 1))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, holding out 20% of the documents."""
    train_docs = _read_documents(spark, data_dir).where(~held_out(5))
    return toxicity.train_from_labels(train_docs, read_table(spark, data_dir, "labels"))


def plan_curriculum(docs: DataFrame) -> mixing.Mixture:
    """Plan a `CURRICULUM` mixture of 1.5 times the word count of `docs`, sampling each document at most twice."""
    return mixing.plan_mixture(
        docs,
        mixing.assign_schedules_round_robin(docs, CURRICULUM),
        ratio=1.5,
        max_epochs=2,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word frequencies and by attention, learned from nine tenths of them."""
    docs = deduplicate_by_id(_read_documents(spark, data_dir))
    baseline = unigram_scores(docs, docs.where(~held_out(10)))
    subwords = lm_scoring.encode_subwords(docs)
    scores = lm_scoring.score(subwords, lm_scoring.train(subwords.where(~held_out(10))))
    columns = [
        "doc_id",
        held_out(10).alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_subwords",
    ]
    return baseline.join(scores, "doc_id").select(*columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's position and token id checksum."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), carry={"ids_crc32": crc32("ids")}
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.evaluate_quality(_read_documents(spark, data_dir)).drop(
        "rejected_by"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_near_duplicate_groups(_read_documents(spark, data_dir))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first use with unused documents last."""
    planned = plan_curriculum(_read_documents(spark, data_dir)).documents
    position_bounds = {
        "first_position": array_min("positions"),
        "last_position": array_max("positions"),
    }
    return (
        planned.withColumns(position_bounds)
        .drop("positions")
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through seekable WARC archives and describe each page that is read back."""
    with create_scratch_folder(spark) as seekable_dir:
        with create_scratch_folder(spark) as stream_dir:
            stream_archives = warc.write_pages(
                read_table(spark, data_dir, "pages"), stream_dir.path
            )
            seekable_archives = warc.normalise(stream_archives, seekable_dir.path)
        return warc.describe_pages(
            warc.read_records(warc.read_index(seekable_archives))
        )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which document to keep."""
    return exact_dedup.find_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    scores = toxicity.score(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, as comma-separated labels."""
    findings = licenses.scan_licenses(_read_documents(spark, data_dir)).drop("spans")
    return findings.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin as `score`, and whether that is too low to accept."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_language(
        docs, language.learn_dictionaries(docs.where(~held_out(5)))
    )
    return predictions.select(
        "doc_id",
        held_out(5).alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )
