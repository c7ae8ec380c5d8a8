"""Build packed training sequences from raw documents: filter toxic text, deduplicate, mix sources and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the
last returns rows from its input and preserves all columns, regardless of their names. Texts are never
truncated, and empty input produces empty output. The three middle stages key documents by id: they drop
rows with a null id, treat rows with the same id as one document, and break ties by the lowest id.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, input_file_name

from tillhouse.llm import exact_dedup, jaccard, packing, toxicity
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import plan_curriculum, train_toxicity_model
from tillhouse.session import get_session
from tillhouse.sources.scratch import materialize

# Token ids are shuffled along with the pieces; this limit keeps a shard within 32 MB.
_PIECES_PER_SHARD = 4096


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `data_dir`. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, data_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null, empty and blank texts compare equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts with no words are always kept."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice and return the rows in training order.

    Texts with no words are dropped. A null source is treated as a separate source.
    """
    return plan_curriculum(docs).in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids. A null or empty text yields only its end-of-text token.

    A sorted table's file names follow its sort order, so using them as the phase preserves the curriculum order
    in the sequence ids.
    """
    passthrough_columns = {"ids": col("ids"), "ids_crc32": crc32("ids")}
    return packing.pack_documents(
        docs,
        phase=input_file_name(),
        carry=passthrough_columns,
        shard_pieces=_PIECES_PER_SHARD,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(get_session(), arguments.data_dir)).write.parquet(
        arguments.output_dir
    )
