"""Join utilities that handle skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastLimitBytes"
SURPLUS = "_surplus"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_ESTIMATE_SLACK = 1.2
_MAX_HOT_KEYS = 10_000
# Salt values per partition that a hot key would fill; enough for hashing to distribute its rows evenly.
_SALTS_PER_PARTITION = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as `groupBy` does.

    Both sides get a dedicated shuffle for this join, even directly after an aggregation on the same
    keys. Adaptive query execution (AQE) needs that shuffle to split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row `summary` to every row using a scalar subquery."""
    with_struct = rows.withColumn("_summary", summary.select(struct("*")).scalar())
    return with_struct.select(*rows.columns, "_summary.*")


def surplus(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return each distinct row of either input, with its count in `rows` minus its count in `other` as `SURPLUS`."""
    signed = rows.withColumn(SURPLUS, lit(1)).unionByName(
        other.withColumn(SURPLUS, lit(-1))
    )
    return signed.groupBy(*rows.columns).agg(F.sum(SURPLUS).alias(SURPLUS))


def subtract(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Like `exceptAll`, but Spark can push a later `prefilter_by_keys` down to both sides before the shuffle."""
    copies = explode(array_repeat(SURPLUS, col(SURPLUS).cast("int")))
    return surplus(rows, other).withColumn(SURPLUS, copies).drop(SURPLUS)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_items(
    rows: DataFrame, item: Column, resolution: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate the `count` of each frequent, non-null `item` per group; the null item holds the exact group total.

    The error is at most `1.1 / resolution` of the total, and rarer items may be missing. Each input
    partition is sketched independently and emits only its locally frequent items, since a globally
    frequent item must be frequent in some partition. The partial counts are summed by item, so no
    single task receives all sketches.
    """
    sketch = call_function("approx_top_k", item, lit(resolution), lit(40 * resolution))
    partitions = rows.withColumn("_origin", spark_partition_id()).groupBy(
        "_origin", *group_keys
    )
    partition_sketches = partitions.agg(
        count("*").alias("rows"), sketch.alias("frequent")
    )
    heavy_hitters = F.filter(
        "frequent", lambda entry: entry["count"] * resolution >= col("rows")
    )
    total = struct(lit(None).alias("item"), col("rows").alias("count"))
    partial_counts = partition_sketches.select(
        *group_keys, inline(concat(heavy_hitters, array(total)))
    )
    return partial_counts.groupBy(*group_keys, "item").agg(
        F.sum("count").alias("count")
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the `xxhash64` of each hot key to its estimated share of the rows.

    Includes every key that would fill half a shuffle partition, and almost none below a quarter.
    """
    resolution = min(4 * get_shuffle_partitions(rows), _MAX_HOT_KEYS)
    counts = frequent_items(rows, xxhash64(*keys), resolution)
    shares = counts.withColumn(
        "share", col("count") / counts.agg(F.max("count")).scalar()
    )
    return {
        item: share
        for item, _, share in shares.where(col("share") * resolution >= 1).collect()
        if item is not None
    }


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = lit(8 * (len(rows.columns) + 2))
    for field in rows.schema:
        if not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
        elif isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return row_bytes


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of `rows` is within `spark.tillhouse.broadcastLimitBytes`."""
    limit = _get_broadcast_limit(rows)
    return (
        limit > 0
        and (rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0) <= limit
    )


def plan_broadcast_batches(rows: DataFrame, batch_key: Column) -> tuple[list[set], set]:
    """Pack the values of a low-cardinality `batch_key` into batches whose rows fit the broadcast limit.

    Return the batches and the set of values that exceed the limit on their own.
    """
    limit = _get_broadcast_limit(rows)
    batches = []
    oversized = set()
    remaining_bytes = 0
    for value, size in sorted(
        rows.groupBy(batch_key).agg(F.sum(_estimate_row_bytes(rows))).collect()
    ):
        if size > limit:
            oversized.add(value)
            continue
        if size > remaining_bytes:
            batches.append(set())
            remaining_bytes = limit
        batches[-1].add(value)
        remaining_bytes -= size
    return batches, oversized


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits the broadcast limit; otherwise leave it unchanged for a shuffle join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` to those that may match `keys`, using a broadcast semi join.

    This avoids shuffling a whole table to process a small batch. If there are too many distinct keys
    to broadcast, all rows are returned, since filtering would itself require that shuffle.
    """
    limit = _get_broadcast_limit(keys)
    row_bytes = _estimate_row_bytes(keys)
    distinct_keys = keys.distinct()
    # Deduplicating the keys needs a shuffle; skip it when the estimate is clearly over the limit.
    estimate = approx_count_distinct(xxhash64(*keys.columns)) * F.min(row_bytes)
    max_bytes, approx_bytes = (
        keys.agg(F.sum(row_bytes).alias("at_most"), estimate.alias("about"))
        .fillna(0)
        .first()
    )
    fits = limit > 0 and (
        max_bytes <= limit
        or (approx_bytes <= _ESTIMATE_SLACK * limit and fits_broadcast(distinct_keys))
    )
    return (
        join_null_safe(rows, broadcast(distinct_keys), keys.columns, "semi")
        if fits
        else rows
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a dimension with few rows per key, using null-safe equality.

    The dimension is broadcast if it fits the broadcast limit. Otherwise both sides are shuffled, each
    hot key is salted in proportion to its fact row count, and only the dimension rows of those keys
    are replicated. Detecting hot keys takes a pass over the join key columns. When `facts` is
    expensive to compute, pass a cheaper table with the same hot keys as `skew_like`.
    """
    if fits_broadcast(dimension):
        return join_null_safe(facts, broadcast(dimension), keys, how)

    fact_types = dict(facts.dtypes)
    typed_keys = [col(key).try_cast(fact_types[key]).alias(key) for key in keys]
    hot_key_shares = hot_keys(
        (facts if skew_like is None else skew_like).select(*typed_keys), keys
    )
    if not hot_key_shares:
        return join_null_safe(facts, dimension, keys, how)

    key_hash = xxhash64(*typed_keys)
    salt_counts = [
        ceil(share * get_shuffle_partitions(facts) * _SALTS_PER_PARTITION)
        for share in hot_key_shares.values()
    ]
    hot_key_salt_count = map_from_arrays(
        lit(list(hot_key_shares)).cast("array<long>"), lit(salt_counts)
    )[key_hash]
    num_salts = when(key_hash.isin(list(hot_key_shares)), hot_key_salt_count).otherwise(
        1
    )
    # The partition id spreads exact duplicates and, unlike a random salt, is deterministic across task retries.
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
    )
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_facts, salted_dimension, [*keys, "_salt"], how).drop(
        "_salt"
    )
