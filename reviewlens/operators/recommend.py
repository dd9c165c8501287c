"""Candidate selection, factor scoring and top-n recommendation.

A factor table is ``(id, features)``: the user and item factors of a trained
ALS model, or any table of that shape. Scoring every target against every
candidate as rows would emit all pairs, so targets and items are instead
packed into bounded blocks by hash, and each pair of a target block and an
item block meets in one group of its own, so that a task never holds more than
one pair. A vectorised helper scores it, masks what each target already
reviewed and keeps only its top k; a final per-target ``row_number`` merges
the item blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reviewlens.functions.categories import segment_model
from reviewlens.operators.joins import join_dimension
from reviewlens.session import written

# Items per item block and targets per target block.
ITEM_BLOCK = 65_536
TARGET_BLOCK = 16_384
# Items and targets whose scores are held at once, and the most answers kept for them.
ITEM_SLICE = 1024
TARGET_SLICE = 512
KEPT_AT_ONCE = 1_000_000

SCORED = StructType(
    [
        StructField("target_id", StringType(), False),
        StructField("k", LongType(), False),
        StructField("item_id", LongType(), False),
        StructField("score", DoubleType(), False),
    ]
)


def dot(left: Column, right: Column) -> Column:
    """Dot product of two equal-length arrays, summed in index order."""
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def as_double_factors(factors: DataFrame) -> DataFrame:
    """``(id bigint, features array<double>)`` from any factor table."""
    return factors.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("features"))


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Score ``(user_id, item_id, ...)`` rows by the factors' dot product, unclipped.

    Pairs whose user or item has no factors drop out. The rows of a very
    active user or a very popular item are spread over several tasks.
    """
    scored, salt = pairs, F.xxhash64("user_id", "item_id")
    for factors, key, into in ((user_factors, "user_id", "_u"), (item_factors, "item_id", "_i")):
        known = as_double_factors(factors).select(F.col("id").alias(key), F.col("features").alias(into))
        scored = join_dimension(scored, known, key, factors.count(), salt_by=salt)
    return scored.select(*pairs.columns, dot(F.col("_u"), F.col("_i")).alias("prediction"))


def seen_items(fact: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` pairs a reviewer has a fact row for."""
    return fact.select("user_id", F.col("business_id").alias("item_id")).distinct()


def reviewed_by_one(fact: DataFrame) -> DataFrame:
    """``(user_id, item_id)`` of businesses that a single reviewer has fact rows for."""
    reviewers = fact.groupBy(F.col("business_id").alias("item_id")).agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("_last"))
    return reviewers.where(F.col("user_id") == F.col("_last")).select("user_id", "item_id")


def candidate_pool(fact: DataFrame) -> DataFrame:
    """Open city businesses with at least one fact row, by dense id."""
    return fact.where(F.col("business_is_open") == 1).select(F.col("business_id").alias("item_id")).distinct()


def known_key(user_key: DataFrame, users: DataFrame) -> DataFrame:
    """The given raw reviewer keys (column ``user_sid``) that are exact users keys."""
    keys = users.select(F.col("user_id").alias("user_sid"))
    return user_key.select("user_sid").distinct().join(keys, "user_sid", "left_semi")


def candidates_unseen(fact: DataFrame, users: DataFrame, user_key: DataFrame) -> DataFrame:
    """Pool businesses the given reviewer has not reviewed.

    ``user_key`` is a one-row table of a raw key in ``user_sid``. A key that is
    not a users key exactly gives no rows.
    """
    key = known_key(user_key, users)
    mine = fact.join(F.broadcast(key), "user_sid", "left_semi").select(F.col("business_id").alias("item_id")).distinct()
    return candidate_pool(fact).join(mine, "item_id", "left_anti").where(key.exists())


def candidates_reviewed_by_others(fact: DataFrame, users: DataFrame, user_key: DataFrame) -> DataFrame:
    """Open businesses with a fact row by anyone other than the given reviewer.

    Each business keeps its smallest and largest reviewer key, a map-side
    partial aggregate; it stays unless both equal the target. A business the
    target reviewed therefore stays when someone else reviewed it too. A key
    that is not a users key exactly gives no rows.
    """
    per_item = (
        fact.where(F.col("business_is_open") == 1)
        .groupBy(F.col("business_id").alias("item_id"))
        .agg(F.min("user_sid").alias("_lo"), F.max("user_sid").alias("_hi"))
    )
    k = known_key(user_key, users).agg(F.min("user_sid")).scalar()
    return per_item.where(k.isNotNull() & ((F.col("_lo") != k) | (F.col("_hi") != k))).select("item_id")


def candidate_pairs(fact: DataFrame, user_ids: DataFrame, user_key: DataFrame) -> DataFrame:
    """``(user_id, item_id)`` for each known target reviewer and each pool business it has not reviewed.

    The result has a row for nearly every target and business, so the target
    set should be small. The pool is split into hash blocks and each target is
    repeated once per block, so the pairs come from a shuffle join on the
    block id that spreads over as many tasks as there are blocks.
    """
    keys = user_ids.select(F.col("user_id").alias("user_sid"), F.col("uid").alias("user_id"))
    targets = user_key.select("user_sid").distinct().join(keys, "user_sid").select("user_id")
    n_blocks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pool = candidate_pool(fact).withColumn("_b", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int"))
    repeated = targets.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    pairs = pool.join(repeated, "_b").select("user_id", "item_id")
    return pairs.join(seen_items(fact), ["user_id", "item_id"], "left_anti")


def _by_taste(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Places of ``users``, those next to each other who rank ``items`` much alike."""
    taste, groups = users * items.std(axis=0), [np.arange(len(users))]
    while len(groups[0]) > TARGET_SLICE:
        halves = []
        for group in groups:
            widest = np.argmax(taste[group].std(axis=0))
            halves += np.array_split(group[np.argsort(taste[group, widest], kind="stable")], 2)
        groups = halves
    return np.concatenate(groups)


def _best_items(users: np.ndarray, ks: np.ndarray, seen: list, item_ids: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row of users, item id, score)`` of each user's ``ks`` best items that are not in ``seen``.

    Items are met in slices, those that the average user likes best first. A
    slice is skipped for every user to whom it promises no score that would
    still enter the list: neither by its largest and smallest factors, nor by
    what the average user makes of it and how far this user is from them. For the others, a
    fast matrix product finds the few items that may enter it; only
    these are scored exactly, dimension by dimension, so that every score
    rounds like a plain dot product and ties break by item id.
    """
    average = users.mean(axis=0)
    liked = items @ average
    order = np.lexsort((item_ids, -liked))
    item_ids, items, liked = item_ids[order], items[order], liked[order]
    by_id = np.argsort(item_ids)
    known = [np.asarray([] if s is None else s, dtype=np.int64) for s in seen]
    hidden_row, hidden = np.repeat(np.arange(len(known)), [len(s) for s in known]), np.concatenate(known)
    hidden_at = by_id[np.searchsorted(item_ids, hidden, sorter=by_id).clip(max=len(item_ids) - 1)]
    present = np.flatnonzero(item_ids[hidden_at] == hidden)
    present = present[np.argsort(hidden_at[present])]
    hidden_row, hidden_at = hidden_row[present], hidden_at[present]

    # How far the fast product may be from the exact score.
    slack = 4 * items.shape[1] * np.finfo(float).eps * np.linalg.norm(users, axis=1) * np.linalg.norm(np.abs(items).max(axis=0))
    starts = np.arange(0, len(item_ids), ITEM_SLICE)
    first_id, largest, smallest = np.minimum.reduceat(item_ids, starts), np.maximum.reduceat(items, starts), np.minimum.reduceat(items, starts)
    # Summed like the exact scores, so that none of them can round to more.
    most_by_factors = np.zeros((len(users), len(starts)))
    for d in range(users.shape[1]):
        most_by_factors += np.maximum(users[:, d, np.newaxis] * largest[:, d], users[:, d, np.newaxis] * smallest[:, d])
    middle, apart = items.mean(axis=0), users - average
    spread = np.maximum.reduceat(np.linalg.norm(items - middle, axis=1), starts)
    most_by_taste = liked[starts] + (apart @ middle)[:, np.newaxis] + np.linalg.norm(apart, axis=1)[:, np.newaxis] * spread + 4 * slack.max()
    # The last score of each list, and its item: one that scores the same enters only with a smaller id.
    lowest, last_id = np.full(len(users), -np.finfo(float).max), np.full(len(users), np.iinfo(np.int64).max)
    row, found, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    for part, begin in enumerate(starts):
        some = items[begin : begin + ITEM_SLICE]
        most = most_by_factors[:, part]
        near = np.flatnonzero(((most > lowest) | ((most == lowest) & (first_id[part] < last_id))) & (most_by_taste[:, part] >= lowest))
        if not len(near):
            continue
        rough = users[near] @ some.T
        hide = slice(*np.searchsorted(hidden_at, (begin, begin + ITEM_SLICE)))
        at_row = np.searchsorted(near, hidden_row[hide]).clip(max=len(near) - 1)
        met = near[at_row] == hidden_row[hide]
        rough[at_row[met], hidden_at[hide][met] - begin] = -np.inf
        longest = int(ks.max())
        if begin == 0 and longest < len(some):
            top = np.sort(np.partition(rough, len(some) - longest, axis=1)[:, len(some) - longest :], axis=1)
            lowest = np.maximum(lowest, top[np.arange(len(users)), longest - ks] - slack)
        new_row, at = np.divmod(np.flatnonzero(rough >= (lowest - slack)[near, np.newaxis]), len(some))
        new_row = near[new_row]
        exact = np.zeros(len(at))
        for d in range(users.shape[1]):
            exact += users[new_row, d] * some[at, d]
        new = item_ids[begin + at]
        enters = (exact > lowest[new_row]) | ((exact == lowest[new_row]) & (new < last_id[new_row]))
        if not enters.any():
            continue
        row, found, score = np.concatenate((row, new_row[enters])), np.concatenate((found, new[enters])), np.concatenate((score, exact[enters]))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == ks[row] - 1
        lowest[row[last]], last_id[row[last]] = score[last], found[last]
        keep = place < ks[row]
        row, found, score = row[keep], found[keep], score[keep]
    return row, found, score


def _block_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Score blocks of targets against blocks of items and keep each target's top k unseen items.

    Each row holds one block of targets and one of items. Few targets are
    scored at once, fewer if they ask for many items, so that memory stays bounded.
    """
    for batch in batches:
        out = [pd.DataFrame({"target_id": pd.Series([], dtype=object), "k": np.empty(0, np.int64), "item_id": np.empty(0, np.int64), "score": np.empty(0)})]
        for block in batch.itertuples(index=False):
            item_ids = np.asarray(block.item_ids, dtype=np.int64)
            if item_ids.size == 0 or len(block.target_ids) == 0:
                continue
            items = np.stack([np.asarray(v, dtype=np.float64) for v in block.item_features])
            users = np.stack([np.asarray(v, dtype=np.float64) for v in block.target_features])
            targets, asked = np.asarray(block.target_ids, dtype=object), np.asarray(block.ks, dtype=np.int64)
            wanted = np.minimum(asked, item_ids.size)
            alike = _by_taste(users, items)
            order, begin = alike[np.argsort(-wanted[alike], kind="stable")], 0
            while begin < len(order):
                now = order[begin : begin + max(1, min(TARGET_SLICE, KEPT_AT_ONCE // int(wanted[order[begin]])))]
                row, found, score = _best_items(users[now], wanted[now], [block.seen[t] for t in now], item_ids, items)
                out.append(pd.DataFrame({"target_id": targets[now][row], "k": asked[now][row], "item_id": found, "score": score}))
                begin += len(now)
        yield pd.concat(out[1:] or out, ignore_index=True)


def top_unseen_items(
    targets: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    candidates: DataFrame,
    seen: DataFrame,
    item_bound: int,
    target_bound: int,
    item_block: int = ITEM_BLOCK,
    target_block: int = TARGET_BLOCK,
) -> DataFrame:
    """Top-k unseen candidates per target with one factor model; see :func:`top_unseen_by_model`."""
    return top_unseen_by_model(
        targets.withColumn("model", F.lit("")),
        {"": (user_factors, item_factors)},
        candidates,
        seen,
        item_bound,
        target_bound,
        item_block,
        target_block,
    )


def top_unseen_by_model(
    targets: DataFrame,
    models: dict[str, tuple[DataFrame, DataFrame]],
    candidates: DataFrame,
    seen: DataFrame,
    item_bound: int,
    target_bound: int,
    item_block: int = ITEM_BLOCK,
    target_block: int = TARGET_BLOCK,
    user_bound: int | None = None,
) -> DataFrame:
    """Top-k unseen candidates per target, by factor score, ties by smaller item id.

    ``targets`` has ``target_id`` (string), ``user_id``, ``k`` and ``model``,
    a key of ``models`` (``model -> (user_factors, item_factors)``); all
    models are scored in one pass with the model as part of every block key.
    Targets whose user has no factors in their model get nothing.
    ``candidates`` has ``item_id``; only candidates with item factors are
    scored. ``seen`` holds ``(user_id, item_id)`` pairs to leave out.
    ``item_bound`` and ``target_bound`` are proven upper bounds on the
    candidates and targets (such as the row counts of the tables they come
    from). The candidates are counted, because every block of them is sent to
    every block of targets. ``user_bound`` bounds the users
    of one model; with it, joins keyed by user broadcast or split hot users
    (one reviewer may send a large share of all requests). Returns
    ``(target_id, rank, item_id, score)`` with ranks 1..min(k, candidates).
    """
    spark = targets.sparkSession
    users = None
    items = None
    for name, (user_factors, item_factors) in models.items():
        u = as_double_factors(user_factors).select(
            F.lit(name).alias("model"), F.col("id").alias("user_id"), F.col("features").alias("target_features")
        )
        i = as_double_factors(item_factors).select(F.lit(name).alias("model"), F.col("id").alias("item_id"), "features")
        users = u if users is None else users.unionByName(u)
        items = i if items is None else items.unionByName(i)
    pool = candidates.select("item_id").distinct()
    pool_rows = min(item_bound, pool.count())
    items = join_dimension(items, pool, "item_id", pool_rows, "left_semi")
    factor_rows = None if user_bound is None else user_bound * len(models)
    wanted = join_dimension(
        targets.where(F.col("k") >= 1).select("target_id", "user_id", "k", "model"),
        users,
        ["model", "user_id"],
        factor_rows,
        salt_by=F.xxhash64("target_id"),
    )

    n_item_blocks = max(1, math.ceil(pool_rows / item_block))
    n_target_blocks = max(1, math.ceil(target_bound / target_block))
    item_block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_item_blocks)).cast("int")

    item_blocks = (
        items.withColumn("ib", item_block_id)
        .groupBy("model", "ib")
        .agg(F.array_sort(F.collect_list(F.struct("item_id", "features"))).alias("_items"))
        .select("model", "ib", F.col("_items.item_id").alias("item_ids"), F.col("_items.features").alias("item_features"))
    )
    seen_lists = join_dimension(seen, pool, "item_id", pool_rows, "left_semi").groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    target_blocks = (
        join_dimension(wanted, seen_lists, "user_id", user_bound, how="left", salt_by=F.xxhash64("target_id"))
        .withColumn("tb", F.pmod(F.xxhash64("target_id"), F.lit(n_target_blocks)).cast("int"))
        .groupBy("model", "tb")
        .agg(F.collect_list(F.struct("target_id", "k", "target_features", "seen")).alias("_t"))
        .select(
            "model",
            "tb",
            F.col("_t.target_id").alias("target_ids"),
            F.col("_t.k").alias("ks"),
            F.col("_t.target_features").alias("target_features"),
            F.col("_t.seen").alias("seen"),
        )
    )
    pair = ["model", "tb", "ib"]
    asking = target_blocks.withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1)))).groupBy(*pair)
    offered = item_blocks.withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(n_target_blocks - 1)))).groupBy(*pair)
    scored = asking.cogroup(offered).applyInPandas(lambda t, i: pd.concat(_block_top_k(iter([t.merge(i, on=pair)]))), SCORED)
    order = Window.partitionBy("target_id").orderBy(F.desc("score"), F.asc("item_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("k"))
    return ranked.select("target_id", "rank", "item_id", "score")


def top_predictions(scored: DataFrame, n: int) -> DataFrame:
    """The n best-scored items per user, ranks 1.. without gaps, ties by smaller item id."""
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("item_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_id", F.col("prediction").alias("score"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retries are identical rows."""
    return requests.dropDuplicates(["request_id"])


def request_user_ids(requests: DataFrame, user_ids: DataFrame, user_rows: int) -> DataFrame:
    """Each distinct request with the dense id of its exact reviewer key, or null."""
    ids = user_ids.select("user_id", F.col("uid").alias("_uid"))
    joined = join_dimension(distinct_requests(requests), ids, "user_id", user_rows, how="left")
    return joined.select("request_id", F.col("_uid").alias("user_id"))


def validate_requests(requests: DataFrame, users: DataFrame, user_rows: int) -> DataFrame:
    """Status of every distinct request: unknown_user, bad_n or ok, with its model."""
    known = users.select("user_id", F.lit(True).alias("_known"))
    joined = join_dimension(distinct_requests(requests), known, "user_id", user_rows, how="left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(F.col("n").isNull() | (F.col("n") < 1), F.lit("bad_n"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("request_id", status.alias("status"), segment_model("segment").alias("model"), "requested_at")


def answer_requests(
    requests: DataFrame,
    user_ids: DataFrame,
    user_rows: int,
    fact: DataFrame,
    models: dict[str, tuple[DataFrame, DataFrame]],
    details: DataFrame,
    item_bound: int,
    request_bound: int,
    exclude_seen: bool = True,
) -> DataFrame:
    """Top-n open city businesses for every valid request, with display details.

    Leaves out what the user reviewed. Without ``exclude_seen`` only
    businesses that nobody else reviewed are left out, and the column
    ``reviewed`` tells which ones the user reviewed.

    ``models`` maps "all" and "restaurants" to ``(user_factors, item_factors)``;
    a request's segment picks one (exactly "Restaurants" picks the restaurant
    model). ``details`` has ``item_id, business_id, name, address, stars,
    latitude, longitude, link``. Unknown users and n below 1 give no rows.
    ``item_bound`` and ``request_bound`` bound the businesses and requests.
    """
    ids = user_ids.select("user_id", F.col("uid").alias("_uid"))
    resolved = join_dimension(distinct_requests(requests), ids, "user_id", user_rows)
    targets = resolved.where(F.col("n") >= 1).select(
        F.col("request_id").alias("target_id"), F.col("_uid").alias("user_id"), F.col("n").alias("k"), segment_model("segment").alias("model")
    )
    left_out = seen_items(fact) if exclude_seen else reviewed_by_one(fact)
    answers = top_unseen_by_model(targets, models, candidate_pool(fact), left_out, item_bound, request_bound, user_bound=user_rows)
    if not exclude_seen:
        # Kept, because the next joins read the answers more than once.
        answers = written(answers, "answers")
        asked = answers.join(targets.select("target_id", "user_id"), "target_id")
        seen = seen_items(fact).withColumn("reviewed", F.lit(True))
        answers = join_dimension(asked, seen, ["user_id", "item_id"], None, how="left", salt_by=F.xxhash64("target_id")).fillna(False, ["reviewed"])
    enriched = join_dimension(answers, details, "item_id", item_bound, salt_by=F.xxhash64("target_id"))
    return enriched.select(
        F.col("target_id").alias("request_id"),
        F.col("rank").cast("int").alias("rank"),
        "item_id",
        "business_id",
        "name",
        "address",
        "stars",
        "latitude",
        "longitude",
        "link",
        *([] if exclude_seen else ["reviewed"]),
        "score",
    )


def business_details(city_businesses: DataFrame, links: DataFrame) -> DataFrame:
    """Display columns of each city business by dense id, with its link or null."""
    return city_businesses.select(
        F.col("id").alias("item_id"), "business_id", "name", "address", "stars", "latitude", "longitude"
    ).join(links, "business_id", "left")


def geo_bounds(points: DataFrame, key: str) -> DataFrame:
    """Bounding box per ``key`` over rows with both coordinates."""
    located = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(key).agg(
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
    )


def hit_rate(ratings: DataFrame, fit, item_bound: int, user_bound: int, k: int = 10) -> DataFrame:
    """How often a top-``k`` list made from past ratings holds something the reviewer liked later.

    ``ratings`` has ``user_id``, ``item_id``, ``rate`` and ``past``. ``fit``
    turns past ratings into ``(user_factors, item_factors)``. Tested are
    reviewers who later gave 4 or 5 stars to a rated business that was new to
    them. One row: how many they are, and the share with a hit in the model's
    list and in that of the most rated businesses.
    """
    past = ratings.where("past")
    known = past.select("user_id", "item_id").distinct()
    popular = past.groupBy(F.col("item_id").alias("id")).agg(F.array(F.count("*").cast("double")).alias("features"))
    items = popular.select(F.col("id").alias("item_id"))
    liked = ratings.where(~F.col("past") & F.col("rate").isin(4, 5)).select("user_id", "item_id").distinct()
    liked = liked.join(items, "item_id", "left_semi").join(known, ["user_id", "item_id"], "left_anti").join(known, "user_id", "left_semi")
    tested = liked.select("user_id").distinct()
    asked = tested.select(F.col("user_id").cast("string").alias("target_id"), "user_id", F.lit(k).alias("k"))
    # Popularity is a model with one factor: 1 for each reviewer, the number of ratings for each business.
    everyone = tested.select(F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features"))
    result = tested
    for name, factors in (("model", fit(past)), ("popular", (everyone, popular))):
        top = top_unseen_items(asked, *factors, items, known, item_bound, user_bound)
        hits = top.select(F.col("target_id").cast("bigint").alias("user_id"), "item_id").join(liked, ["user_id", "item_id"])
        result = result.join(hits.select("user_id", F.lit(1).alias(name)).distinct(), "user_id", "left")
    rates = [F.avg(F.coalesce(name, F.lit(0))).alias(f"{name}_hit_rate") for name in ("model", "popular")]
    return result.agg(F.count("*").alias("tested"), *rates)


def recommendation_markers(answers: DataFrame) -> DataFrame:
    """Ranked map markers with links for located recommendations."""
    located = answers.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    label = F.concat(F.lit("Rank "), F.col("rank").cast("string"), F.lit(": "), F.coalesce(F.col("name"), F.lit("null")))
    return located.select("request_id", "rank", "latitude", "longitude", "name", "link", label.alias("label"))


def segment_model_choice(requests: DataFrame, user_ids: DataFrame, user_rows: int, rated: dict[str, DataFrame]) -> DataFrame:
    """Model per distinct request and whether that model has factors for the user.

    ``rated`` maps each model name to a one-column table of the dense user ids
    occurring in its ratings.
    """
    ids = user_ids.select("user_id", F.col("uid").alias("_uid"))
    resolved = join_dimension(distinct_requests(requests), ids, "user_id", user_rows, how="left").select(
        "request_id", "_uid", segment_model("segment").alias("model")
    )
    known = None
    for model, users in rated.items():
        part = users.select(F.col("user_id").alias("_uid")).distinct().withColumn("model", F.lit(model))
        known = part if known is None else known.unionByName(part)
    flagged = join_dimension(
        resolved, known.withColumn("_has", F.lit(True)), ["_uid", "model"], user_rows * len(rated), how="left",
        salt_by=F.xxhash64("request_id"),
    )
    return flagged.select("request_id", "model", F.coalesce(F.col("_has"), F.lit(False)).alias("has_factors"))
