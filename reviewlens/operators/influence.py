"""Standing of reviewers in the friend network: being listed by influential people counts more.

A user's influence is what a random walker along the friend lists leaves
with them: with probability 0.85 it follows a list, otherwise it starts again
anywhere. The walk is repeated until no value moves any more. Only users whom
somebody lists need a row in between; all others share one value. Every
round is written to the shared scratch folder, so a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ids import Dictionary
from reviewlens.operators.joins import join_dimension
from reviewlens.session import written

FOLLOW = 0.85
# Largest relative change of any value in the last round. What all later rounds
# could add is at most FOLLOW / (1 - FOLLOW), or 5.7 times that.
TOLERANCE = 5e-5


def friend_links(users: DataFrame, user_ids: Dictionary) -> DataFrame:
    """``(uid, friends)``: the distinct known users other than themselves whom each user lists, as dense ids."""
    me = join_dimension(users.select("user_id", F.array_distinct("friends").alias("friends")), user_ids.table, "user_id", user_ids.size)
    named = me.select("uid", F.explode("friends").alias("friend"))
    known = join_dimension(named, user_ids.table.toDF("friend", "friend_uid"), "friend", user_ids.size)
    return known.where("uid <> friend_uid").groupBy("uid").agg(F.collect_list("friend_uid").alias("friends"))


def influence(users: DataFrame, user_ids: Dictionary, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``(user_id, influence, listed_by)`` per user; influence sums to 1.

    ``listed_by`` counts the users who list them. Users who list nobody pass
    their influence on to everybody alike. ``user_ids`` must hold exactly the
    keys of ``users``.
    """
    n = user_ids.size
    links = written(friend_links(users, user_ids), "friend-links")
    targets = links.select(F.explode("friends").alias("uid"))
    received = written(targets.groupBy("uid").agg(F.count("*").alias("listed_by"), F.lit(0.0).alias("got"), F.lit(0.0).alias("before")), "influence")
    listed = received.select("uid", "listed_by")
    # Everybody starts alike: ``rest`` is what each user has besides what lists bring.
    rest, change = 1 / max(n, 1), 1.0
    while change > tolerance:
        share = (F.lit(rest) + follow * F.coalesce("got", F.lit(0.0))) / F.size("friends")
        sent = links.join(received.select("uid", "got"), "uid", "left").select(F.explode("friends").alias("uid"), share.alias("share"))
        sums = sent.groupBy("uid").agg(F.sum("share").alias("got"))
        received = written(sums.join(received.select("uid", F.col("got").alias("before")), "uid"), "influence")
        total = received.agg(F.sum("got")).first()[0] or 0.0
        last, rest = rest, ((1 - follow) + follow * (1 - total)) / max(n, 1)
        now = rest + follow * F.col("got")
        moved = received.agg(F.max(F.abs(now - last - follow * F.col("before")) / now)).first()[0] or 0.0
        change = max(moved, abs(rest - last) / rest)
    values = user_ids.table.join(received, "uid", "left").join(listed, "uid", "left")
    return values.select("user_id", (F.lit(rest) + follow * F.coalesce("got", F.lit(0.0))).alias("influence"), F.coalesce("listed_by", F.lit(0)).alias("listed_by"))
