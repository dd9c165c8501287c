"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import scratch_path

# Largest set of row keys, in rows, that is shipped whole to every task (about 16 bytes a row).
BROADCAST_KEYS = 2_000_000

# Bytes of rows handed to Python at once; long texts make batches of fewer rows.
BATCH_BYTES = 8 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(frame: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` on small batches, which bounds the memory of executors and Python workers.

    Sets the session's limit to ``BATCH_BYTES`` unless the session already has one.
    """
    conf = frame.sparkSession.conf
    if _BATCH_LIMIT not in conf.getAll:
        conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
    return frame.mapInArrow(function, schema)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new folder in the shared scratch space and read it back.

    What follows no longer depends on the steps before: a lost executor costs
    only the tasks it ran since, and two readers see the same rows.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``frame`` has it (in any letter case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_keys(frame: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose ``on`` is in ``keys``.

    ``keys`` has that one column. It is counted first and shipped to every
    task only within ``BROADCAST_KEYS`` rows; a larger one joins by shuffle.
    """
    keys = keys.select(on).distinct()
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return frame.join(F.broadcast(keys) if small else keys, on, how)
