"""Dense integer ids for string keys.

Keys are numbered in ascending code-point order without gaps. A global
``row_number`` would pull every key into one task, so the keys are
range-partitioned instead: each partition numbers its own keys and adds the
number of keys in all earlier partitions. Range boundaries come from a random
sample, so the partitioned keys are checkpointed before they are counted; a
recomputation after a lost executor then reads the same partitions back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import join_dimension
from reviewlens.session import checkpoint_dir

_PART = "_part"


@dataclass(frozen=True)
class Dictionary:
    """A key-to-id table and the number of keys in it."""

    table: DataFrame
    size: int
    key: str
    id_col: str


def dense_ids(df: DataFrame, key: str, id_col: str = "id", offset: int = 0, partitions: int | None = None) -> Dictionary:
    """Number the distinct non-null values of ``key`` from ``offset`` in code-point order.

    The ids are ``offset .. offset + n - 1``, each once, whatever the input's
    partitioning. Runs three small jobs: the partition checkpoint, the
    per-partition counts and the checkpoint of the finished dictionary.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = keys.repartitionByRange(n_parts, F.col(key)).withColumn(_PART, F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    counts = {row[_PART]: row["n"] for row in ranged.groupBy(_PART).agg(F.count("*").alias("n")).collect()}
    starts, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        starts.append(running)
        running += counts.get(part, 0)

    if not starts:
        empty = ranged.select(F.col(key), F.lit(None).cast("bigint").alias(id_col)).limit(0)
        return Dictionary(empty, 0, key, id_col)
    start_of_part = F.array(*[F.lit(s).cast("bigint") for s in starts])[F.col(_PART)]
    within = F.row_number().over(Window.partitionBy(_PART).orderBy(key)).cast("bigint")
    table = ranged.select(key, (F.lit(offset).cast("bigint") + start_of_part + within - 1).alias(id_col))
    # Materialised once, so every later join reads the finished dictionary.
    return Dictionary(table.checkpoint(eager=True), running, key, id_col)


def business_dictionary(business: DataFrame) -> Dictionary:
    """Business ids 0 .. B-1 over every business key, any city, open or closed."""
    return dense_ids(business, "business_id", "bid", offset=0)


def user_dictionary(users: DataFrame, business_count: int) -> Dictionary:
    """User ids B+1 .. B+U, so they never collide with business ids; B itself is unused."""
    return dense_ids(users, "user_id", "uid", offset=business_count + 1)


def extended(known: Dictionary, rows: DataFrame, offset: int) -> Dictionary:
    """``known`` with the keys of ``rows`` that it lacks, numbered from ``offset`` in code-point order.

    No known id changes. The new column ``is_new`` marks the added keys.
    """
    new = dense_ids(rows.join(known.table, known.key, "left_anti"), known.key, known.id_col, offset)
    table = known.table.withColumn("is_new", F.lit(False)).unionByName(new.table.withColumn("is_new", F.lit(True)))
    return Dictionary(table, known.size + new.size, known.key, known.id_col)


def update_dictionaries(business_ids: Dictionary, user_ids: Dictionary, business: DataFrame, users: DataFrame) -> tuple[Dictionary, Dictionary]:
    """Both dictionaries with newly arrived keys: businesses first, then users, after all known ids.

    The id between the first businesses and users stays unused, so the next
    free id is the number of known keys plus one. An update with the same
    tables adds nothing.
    """
    businesses = extended(business_ids, business, business_ids.size + user_ids.size + 1)
    return businesses, extended(user_ids, users, businesses.size + user_ids.size + 1)


def users_with_dense_ids(users: DataFrame, user_ids: Dictionary) -> DataFrame:
    """Each users row with its string key replaced by the dense id, other columns unchanged."""
    other = [c for c in users.columns if c != "user_id"]
    joined = join_dimension(users, user_ids.table, "user_id", user_ids.size)
    return joined.select(F.col("uid").alias("id"), *other)


def friend_id_lists(users: DataFrame, user_ids: Dictionary) -> DataFrame:
    """Translate every friend list to dense ids, keeping list order and repeats.

    Friends that are not a users key drop out; a null, empty or wholly unknown
    list gives an empty array. The list is exploded with positions, joined to
    the dictionary, and regrouped per user; a user's list never leaves one
    group, and lists are bounded by the profile itself.
    """
    me = join_dimension(users.select("user_id", "friends"), user_ids.table, "user_id", user_ids.size)
    exploded = me.select("uid", F.posexplode("friends").alias("pos", "friend"))
    friend_ids = user_ids.table.select(F.col("user_id").alias("friend"), F.col("uid").alias("friend_uid"))
    resolved = join_dimension(exploded, friend_ids, "friend", user_ids.size)
    grouped = resolved.groupBy("uid").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "friend_uid"))),
            lambda s: s["friend_uid"],
        ).alias("friend_ids")
    )
    return (
        me.select("uid")
        .join(grouped, "uid", "left")
        .select(
            F.col("uid").alias("user_id"),
            F.coalesce(F.col("friend_ids"), F.array().cast("array<bigint>")).alias("friend_ids"),
        )
    )
