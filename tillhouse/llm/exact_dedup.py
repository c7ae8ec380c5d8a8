"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark functions.

The index (Fagin et al., "Extendible Hashing", 1979) consists of three Parquet tables in one folder:

- `directory` maps each `slot` (the first `depth` bits of a key) to its `bucket`. An overflowing bucket is split
  on its next bit, and the directory doubles when a bucket's local depth exceeds the global depth.
- `buckets` stores a collision chain of the distinct texts for each `key`, with the document retained for each text.
- `members` maps each document to its entry in `buckets`.

Hash keys are only used to group candidates. Texts are compared byte for byte, so a hash collision adds work but
never merges different texts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    replace,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import deduplicate_by_id, text_or_empty, exclude_ids
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.scratch import materialize, create_scratch_folder

_WHITE_SPACE = " \t\n\v\f\r"
_COPIES_PER_RUN = 1 << 16


def _add_dedup_keys(docs: DataFrame, key_bits: int) -> DataFrame:
    """Compute each document's whitespace-free `content`, hash `key` and retention priority `claim` (lowest is kept)."""
    text = content = text_or_empty()
    for char in _WHITE_SPACE:
        content = replace(content, lit(char), lit(""))
    priority = struct((-length(text)).alias("shortness"), "doc_id")
    normalized = docs.select(
        "doc_id", priority.alias("claim"), content.cast("binary").alias("content")
    )
    return normalized.withColumn(
        "key", shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    )


def _find_overflowing_buckets(
    key_counts: DataFrame, capacity: int, key_bits: int, scratch: TemporaryFolder
) -> tuple[DataFrame, int]:
    """Return the key prefixes (`prefix`, `bits`) that must be split and the resulting directory depth.

    A single pass counts the keys under every prefix, down to the depth required for uniformly distributed
    keys. The directory doubles again only if a bucket at that depth still overflows.
    """
    for depth in range(
        min(key_bits, (key_counts.count() // capacity).bit_length() + 1), key_bits + 1
    ):
        slot_counts = key_counts.groupBy(
            shiftright("key", key_bits - depth).alias("cell")
        ).agg(count("*").alias("keys"))
        levels = slot_counts.withColumn("bits", explode(sequence(lit(0), lit(depth))))
        prefix_counts = levels.groupBy(
            "bits", expr(f"shiftright(cell, {depth} - bits)").alias("prefix")
        ).sum("keys")
        overflowing = materialize(
            prefix_counts.where(col("sum(keys)") > capacity).select("bits", "prefix"),
            scratch,
        )
        required_depth = overflowing.agg(F.max("bits") + 1).first()[0] or 0
        if required_depth <= depth:
            break
    return overflowing, required_depth


def _build_directory(overflowing: DataFrame, depth: int) -> DataFrame:
    """Map slots to buckets. Each bucket is a leaf of the prefix tree, identified by its first slot."""
    root = overflowing.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("bits"), col("id").alias("prefix")
    )
    children = overflowing.selectExpr(
        "bits + 1 AS bits", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    buckets = root.unionByName(children).join(overflowing, ["bits", "prefix"], "anti")
    start_slot, end_slot = (
        expr(f"shiftleft({prefix}, {depth} - bits)")
        for prefix in ("prefix", "prefix + 1")
    )
    return buckets.select(
        explode(sequence(start_slot, end_slot - 1)).alias("slot"),
        start_slot.alias("bucket"),
        "bits",
    )


def _merge_duplicate_runs(keyed_docs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Pre-aggregate identical texts into runs of bounded size, so a large group reaches its task as a few rows.

    A text with a unique key needs no comparison, so its content is set to null before the aggregation shuffle.
    """
    df = lookup_join(keyed_docs, key_counts.where(col("rows") > 1), ["key"])
    content_to_compare = when(isnotnull("rows"), col("content"))
    salt = spark_partition_id() % ceil(col("rows") / _COPIES_PER_RUN)
    df = df.withColumns(
        {
            "digest": unhex(sha2("content", 256)),
            "content": content_to_compare,
            "part": salt,
        }
    )
    runs = df.groupBy("key", "digest", "content", "part").agg(
        F.min("claim").alias("claim"),
        count("*").alias("copies"),
        collect_list("doc_id").alias("members"),
    )
    return runs.withColumn("run", col("claim.doc_id"))


def _build_collision_chains(runs: DataFrame) -> DataFrame:
    """Range-partition runs by bucket and assign each key's distinct texts a `link` number in byte order."""
    partitioned = runs.repartitionByRange("bucket")
    chain_window = Window.partitionBy("bucket", "key").orderBy("content")
    same_text_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    return partitioned.select(
        "bucket",
        "key",
        dense_rank().over(chain_window).alias("link"),
        "digest",
        "run",
        F.min("claim").over(same_text_window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(same_text_window).alias("group_size"),
    )


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored under `path`, with keys of `key_bits` bits."""

    spark: SparkSession
    path: str
    key_bits: int = 62

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def build(self, docs: DataFrame, bucket_capacity: int = 1 << 12) -> "HashIndex":
        """Index `docs` with at most `bucket_capacity` keys per bucket. The index folder must be new."""
        if bucket_capacity < 1 or not 1 <= self.key_bits <= 62:
            raise ValueError(
                "a bucket must hold at least one key, and a key have 1 to 62 bits"
            )
        keyed_docs = _add_dedup_keys(deduplicate_by_id(docs), self.key_bits)
        with create_scratch_folder(self.spark) as scratch:
            key_counts = materialize(
                keyed_docs.groupBy("key").agg(count("*").alias("rows")), scratch
            )
            overflowing, depth = _find_overflowing_buckets(
                key_counts, bucket_capacity, self.key_bits, scratch
            )
            _build_directory(overflowing, depth).write.parquet(f"{self.path}/directory")
            runs = materialize(_merge_duplicate_runs(keyed_docs, key_counts), scratch)
            _build_collision_chains(
                self._with_buckets(runs.drop("members"))
            ).write.parquet(f"{self.path}/buckets")
            runs.select(explode("members").alias("doc_id"), "run").write.parquet(
                f"{self.path}/members"
            )
        return self

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each indexed document."""
        joined = self.table("members").join(self.table("buckets"), "run")
        is_kept = col("doc_id") == col("keep_id")
        hex_digest = lower(F.hex("digest"))
        return joined.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            hex_digest.alias("text_sha256"),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up new `docs` by SHA-256, returning each row's `doc_id` and the indexed `keep_id` (null if unmatched)."""
        probes = _add_dedup_keys(docs, self.key_bits).select(
            "doc_id", "key", unhex(sha2("content", 256)).alias("digest")
        )
        entries = self.table("buckets").where(col("run") == col("keep_id"))
        entries = entries.select("bucket", "key", "digest", "keep_id")
        joined = lookup_join(
            self._with_buckets(materialize(probes)),
            entries,
            ["bucket", "key", "digest"],
        )
        return joined.select("doc_id", "keep_id")

    def _with_buckets(self, df: DataFrame) -> DataFrame:
        directory = self.table("directory").select("slot", "bucket")
        depth = directory.count().bit_length() - 1
        with_slots = df.withColumn("slot", shiftright("key", self.key_bits - depth))
        return with_slots.join(broadcast_if_small(directory), "slot").drop("slot")


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the SHA-256 `digest` of its whitespace-free text, without building an index."""
    return _add_dedup_keys(docs, HashIndex.key_bits).select(
        "doc_id", unhex(sha2("content", 256)).alias("digest")
    )


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace; see `HashIndex.groups`.

    Each group keeps the document with the longest original text, breaking ties by the smallest ID.
    Null, empty and blank texts form one group. IDs are handled by `corpus.deduplicate_by_id`, other
    columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    return HashIndex(spark, create_scratch_folder(spark).path).build(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows marked as kept by `find_duplicates`, preserving all columns."""
    return exclude_ids(
        deduplicate_by_id(docs),
        materialize(find_duplicates(docs).where(~col("kept")).select("doc_id")),
    )
