"""Join strategies for a large fact table against a dimension.

A dimension small enough (by a row bound the caller proves, such as the
dimension table's own row count, and the width of its rows) is broadcast. Beyond that bound the join
shuffles on the key, and hot keys are split: one key-only partial count over
the fact finds every key holding more than ``reviewlens.join.hotKeyRows``
rows, each such key's fact rows are spread over ``ceil(rows / hotKeyRows)``
slices by a deterministic hash, and only that key's dimension row is
repeated once per slice. Rows with a null key are spread over all tasks. A business drawing a third of all reviews thus
lands in many tasks of bounded size, and cold keys cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from reviewlens.session import scratch_path

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Largest dimension in estimated bytes; wide rows reach it long before the row bound.
# Each one passes through the driver, and a job may ship dozens.
BROADCAST_MAX_BYTES = 32 << 20
# Rows of one key that one task may receive before the key is split.
HOT_KEY_ROWS = 1_000_000
# Hot keys that are always few enough to ship to every task.
SMALL_HOT_LIST = 100_000

SALT = "_salt"
_SLICES = "_slices"


def broadcast_max_rows(spark) -> int:
    """The session's broadcast bound in rows (``reviewlens.join.broadcastMaxRows``)."""
    return int(spark.conf.get("reviewlens.join.broadcastMaxRows", str(BROADCAST_MAX_ROWS)))


def value_bytes(kind: DataType) -> int:
    """Rough size of one value: 8 bytes for a number, 40 for a string, 32 elements for a list."""
    if isinstance(kind, StructType):
        return sum(value_bytes(f.dataType) for f in kind.fields)
    if isinstance(kind, ArrayType):
        return 32 * value_bytes(kind.elementType)
    if isinstance(kind, MapType):
        return 32 * (value_bytes(kind.keyType) + value_bytes(kind.valueType))
    return 40 if isinstance(kind, (StringType, BinaryType)) else 8


def fits_broadcast(dim: DataFrame, rows: int | None) -> bool:
    """Whether ``dim``, with at most ``rows`` rows, may be shipped whole to every task."""
    return rows is not None and rows <= broadcast_max_rows(dim.sparkSession) and rows * value_bytes(dim.schema) <= BROADCAST_MAX_BYTES


def hot_key_rows(spark) -> int:
    """The session's hot-key threshold in rows (``reviewlens.join.hotKeyRows``)."""
    return int(spark.conf.get("reviewlens.join.hotKeyRows", str(HOT_KEY_ROWS)))


def hot_keys(fact: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` fact rows and the number of slices each needs."""
    counts = fact.select(*keys).dropna().groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot = counts.where(F.col("_rows") > threshold)
    return hot.select(*keys, F.ceil(F.col("_rows") / F.lit(threshold)).cast("int").alias(_SLICES))


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    dim_rows: int | None,
    how: str = "inner",
    salt_by: Column | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``on``, broadcasting ``dim`` when ``dim_rows`` allows.

    ``dim_rows`` must be an upper bound on the rows of ``dim`` (for a filtered
    dimension, the row count of the table it came from); ``None`` means no
    bound is known and always takes the shuffle path. Every dimension row of
    a hot key is repeated once per slice, so each fact row still meets each of
    its dimension rows exactly once. ``salt_by`` picks the slice of a hot
    key's fact row (default: a hash of the whole row); it must be
    deterministic so a recomputed task sends each row to the same slice.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    spark = fact.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim, dim_rows):
        return fact.join(F.broadcast(dim), keys, how)

    if fact.isStreaming:
        # Hot keys of future micro-batches are unknown; each batch joins by plain shuffle.
        return fact.join(dim, keys, how)
    threshold = hot_key_rows(spark)
    salt_source = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in fact.columns])
    # The hot keys are counted once and kept as a table, however many there are.
    path = scratch_path(spark, "hot-keys")
    hot_keys(fact, keys, threshold).write.parquet(path)
    hot = spark.read.parquet(path)
    n_hot = hot.count()
    if n_hot <= broadcast_max_rows(spark) or n_hot <= SMALL_HOT_LIST:
        hot = F.broadcast(hot)
    # A null key matches nothing, so its rows may go anywhere and are spread evenly.
    null_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    spread = F.when(null_key, F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    slices = F.coalesce(spread, F.col(_SLICES), F.lit(1)) if n_hot else F.coalesce(spread, F.lit(1))
    fact_side, dim_side = (fact.join(hot, keys, "left"), dim.join(hot, keys, "left")) if n_hot else (fact, dim)
    salted_fact = fact_side.withColumn(SALT, F.pmod(salt_source, slices).cast("int")).drop(_SLICES)
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SLICES), F.lit(1)) - 1)) if n_hot else F.lit(0)
    salted_dim = dim_side.withColumn(SALT, copies).drop(_SLICES)
    return salted_fact.join(salted_dim, keys + [SALT], how).drop(SALT)
