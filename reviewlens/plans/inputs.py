"""The tables of one data folder and the shared stages built from them.

Named queries over the same folder share their dictionaries, row bounds and
facts: the dictionaries are checkpointed once per session and folder, and the
city review fact and the wide fact are persisted on first use, so a session
answering many queries joins the raw tables once instead of once per query.
A lost cache block is recomputed from the checkpointed dictionaries, which
gives the same rows again.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions.categories import DEFAULT_CITY
from reviewlens.operators import facts, ids
from reviewlens.session import file_state
from reviewlens.sources.io import read_table


class Inputs:
    """Lazy access to the raw tables of ``base_dir`` and the stages derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, city: str = DEFAULT_CITY):
        self.spark = spark
        self.base_dir = base_dir
        self.city = city
        self._counts: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def rows(self, name: str) -> int:
        """Row count of a raw table: the proven bound used to pick join strategies."""
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    @cached_property
    def business_ids(self) -> ids.Dictionary:
        return ids.business_dictionary(self.table("business"))

    @cached_property
    def user_ids(self) -> ids.Dictionary:
        return ids.user_dictionary(self.table("users"), self.business_ids.size)

    @cached_property
    def _fact(self) -> DataFrame:
        return self._build_fact(()).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _wide(self) -> DataFrame:
        return facts.wide_fact(self.table("business"), self.table("review"), self.rows("business"), self.city).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def fact(self, extra_review_columns: tuple[str, ...] = ()) -> DataFrame:
        """The city review fact (see :func:`reviewlens.operators.facts.review_fact`).

        The plain fact is shared and persisted; a fact carrying extra review
        columns (such as the text) is built fresh and not kept.
        """
        if not extra_review_columns:
            return self._fact
        return self._build_fact(extra_review_columns)

    def _build_fact(self, extra_review_columns: tuple[str, ...]) -> DataFrame:
        return facts.review_fact(
            self.table("business"),
            self.table("review"),
            self.table("users"),
            self.business_ids,
            self.user_ids,
            self.rows("business"),
            self.rows("users"),
            self.city,
            extra_review_columns,
        )

    def wide_fact(self, with_tags: bool = False) -> DataFrame:
        """City reviews with string keys; the plain variant is shared and persisted."""
        if not with_tags:
            return self._wide
        return facts.wide_fact(self.table("business"), self.table("review"), self.rows("business"), self.city, with_tags)

    def city_businesses(self) -> DataFrame:
        return facts.city_businesses(self.table("business"), self.business_ids, self.city)

    def release(self) -> None:
        """Free the persisted facts."""
        for name in ("_fact", "_wide"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def ratings(self, segment: str = "all") -> DataFrame:
        """Rating triples of a segment: ``"all"`` or a primary category such as ``"Restaurants"``."""
        fact = self.fact()
        return facts.ratings_from_fact(fact) if segment == "all" else facts.ratings_category(fact, segment)


_LOCK = threading.Lock()
_CACHE: dict[tuple, tuple[tuple, Inputs]] = {}


def inputs(spark: SparkSession, base_dir: str, city: str = DEFAULT_CITY) -> Inputs:
    """Shared :class:`Inputs` for this session and folder, made anew when a table's files change."""
    key = (id(spark), spark.sparkContext.applicationId, base_dir.rstrip("/"), city)
    state = file_state(spark, base_dir)
    with _LOCK:
        known, found = _CACHE.get(key, (None, None))
        if found is None or known != state:
            if found is not None:
                found.release()
            found = Inputs(spark, base_dir, city)
            _CACHE[key] = (state, found)
        return found
