"""Corpus table schemas and row selection helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    crc32,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per ID, for operators whose output references rows by ID.

    Rows with a null ID are dropped. Among rows with the same ID, one is selected deterministically
    by a hash of its values. In the common case where IDs are unique, only the IDs are shuffled.
    """
    df = df.where(isnotnull(id_col))
    duplicate_ids = (
        df.groupBy(id_col)
        .agg(count("*").alias("rows"))
        .where(col("rows") > 1)
        .select(id_col)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    duplicates = df.join(duplicate_ids, id_col, "semi").select(
        id_col, struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy(id_col).agg(
        max_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return df.join(duplicate_ids, id_col, "anti").unionByName(
        deduplicated.select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is in `ids`. Avoids shuffling text if `ids` is small enough to broadcast."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in `ids`, the complement of `filter_by_ids`."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "anti")


def sample(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows for the `sample_size` IDs with the smallest hashes, independent of partitioning."""
    ids = docs.where(isnotnull("doc_id")).select(
        "doc_id", hash_to_uniform("doc_id").alias("draw")
    )
    approx_id_count = ids.agg(approx_count_distinct("doc_id")).first()[0]
    # Prefilter so the final top-k task does not receive `sample_size` IDs from every partition.
    candidates = ids.where(
        col("draw") * approx_id_count < 2 * sample_size + 100
    ).distinct()
    return filter_by_ids(
        docs, materialize(candidates.orderBy("draw", "doc_id").limit(sample_size))
    )
