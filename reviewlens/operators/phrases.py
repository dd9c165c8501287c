"""Pairs of words that stand together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import join_dimension
from reviewlens.operators.text import stop_word_set
from reviewlens.session import checkpoint_dir

MIN_OCCURRENCES = 5
# Log-likelihood ratio that chance exceeds once in a thousand times.
MIN_SCORE = 10.83

_WHITE = r"\x20\x09-\x0D"


def successive_words(text: Column | str = "text") -> Column:
    """``(word_1, word_2)`` structs of lower-cased words with nothing but white space between them.

    Anything else that is no letter ends a stretch of words, so no pair
    crosses a comma, a digit or the end of a sentence.
    """
    column = F.col(text) if isinstance(text, str) else text
    stretches = F.split(F.lower(F.coalesce(column, F.lit(""))), rf"[^\p{{L}}{_WHITE}]+")

    def pairs(stretch: Column) -> Column:
        words = F.array_remove(F.split(stretch, f"[{_WHITE}]+"), "")
        firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.zip_with(firsts, F.slice(words, 2, F.size(words)), lambda a, b: F.struct(a.alias("word_1"), b.alias("word_2")))

    return F.flatten(F.transform(stretches, pairs))


def _cell(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def phrases(documents: DataFrame, stop_words: DataFrame, stop_rows: int, min_occurrences: int = MIN_OCCURRENCES, min_score: float = MIN_SCORE) -> DataFrame:
    """``(polarity, word_1, word_2, occurrences, score)`` of the pairs typical for a polarity.

    ``documents`` has ``polarity`` and ``text``. The score is the
    log-likelihood ratio of the pair against independent words. Pairs with a
    stop word or a one-letter word don't count, not even towards the totals.
    Pairs are counted inside each task before anything is shuffled, and stop
    words are taken out of the counts, not of the text.
    """
    checkpoint_dir(documents.sparkSession)
    found = documents.select("polarity", F.explode(successive_words()).alias("pair")).select("polarity", "pair.*")
    found = found.where((F.char_length("word_1") > 1) & (F.char_length("word_2") > 1))
    counts = found.groupBy("polarity", "word_1", "word_2").agg(F.count("*").alias("a"))
    stops = stop_word_set(stop_words)
    for word in ("word_1", "word_2"):
        counts = join_dimension(counts, stops.toDF(word), word, stop_rows, how="left_anti")
    # Four sums read the pair counts.
    counts = counts.checkpoint(eager=True)
    scored = counts.where(F.col("a") >= min_occurrences)
    for word, total in (("word_1", "b"), ("word_2", "c")):
        sums = counts.groupBy("polarity", word).agg(F.sum("a").alias(total)).checkpoint(eager=True)
        scored = join_dimension(scored, sums, ["polarity", word], sums.count())
    # One row per polarity.
    scored = scored.join(F.broadcast(counts.groupBy("polarity").agg(F.sum("a").alias("n"))), "polarity")
    a, b, c, n = (F.col(name).cast("double") for name in ("a", "b", "c", "n"))
    score = 2 * (
        _cell(a, b * c / n) + _cell(b - a, b * (n - c) / n) + _cell(c - a, (n - b) * c / n) + _cell(n - b - c + a, (n - b) * (n - c) / n)
    )
    return scored.where(a * n > b * c).select("polarity", "word_1", "word_2", F.col("a").alias("occurrences"), score.alias("score")).where(F.col("score") >= min_score)
