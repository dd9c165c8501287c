"""Named queries over review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import text
from reviewlens.operators.phrases import phrases
from reviewlens.plans.inputs import Inputs, inputs
from reviewlens.plans.facts import DICTIONARIES_SQL, CITY_BUSINESS_SQL

REVIEW_POLARITY_SQL = """
SELECT review_id, user_id, CASE WHEN stars IN (4, 5) THEN 'good' ELSE 'bad' END AS polarity
FROM review WHERE stars IN (1, 2, 4, 5)"""


def review_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews labelled good or bad by their stars."""
    return text.review_polarity(inputs(spark, base_dir).table("review"))


def polarity_documents(src: Inputs) -> DataFrame:
    """Distinct city reviews by known reviewers with ``user_id`` (raw key), polarity and text."""
    fact = src.fact(extra_review_columns=("review_id", "text"))
    labelled = fact.select(
        "review_id", F.col("user_sid").alias("user_id"), text.polarity("user_rate_stars").alias("polarity"), "text"
    ).where(F.col("polarity").isNotNull())
    return labelled.dropDuplicates(["review_id"])


TERMS_SQL = f"""
{DICTIONARIES_SQL},
{CITY_BUSINESS_SQL},
docs AS (
  SELECT DISTINCT r.review_id, r.user_id, CASE WHEN r.stars IN (4, 5) THEN 'good' ELSE 'bad' END AS polarity, r.text
  FROM review r JOIN city_biz b ON r.business_id = b.business_id JOIN users u ON u.user_id = r.user_id
  WHERE r.stars IN (1, 2, 4, 5)
),
stop AS (SELECT DISTINCT lower(trim(word)) AS term FROM stop_words),
occ AS (
  SELECT user_id, polarity, term FROM (
    SELECT user_id, polarity, unnest(regexp_extract_all(lower(coalesce(text, '')), '\\p{{L}}+')) AS term FROM docs
  ) WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop)
),
tc AS (SELECT user_id, polarity, term, count(*) AS tf FROM occ GROUP BY 1, 2, 3),
dfs AS (SELECT polarity, term, count(*) AS df FROM tc GROUP BY 1, 2),
nd AS (SELECT polarity, count(DISTINCT user_id) AS n FROM tc GROUP BY 1),
w AS (
  SELECT tc.user_id, tc.polarity, tc.term, tc.tf, dfs.df, tc.tf * ln((nd.n + 1) / (dfs.df + 1)) AS weight
  FROM tc JOIN dfs USING (polarity, term) JOIN nd USING (polarity)
),
top AS (
  SELECT user_id, polarity, term AS text, weight AS size FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, polarity ORDER BY weight DESC, term) AS rk FROM w
  ) WHERE rk <= 50
)"""

TERM_COUNTS_SQL = f"WITH {TERMS_SQL} SELECT * FROM tc"


def _counts(src: Inputs) -> DataFrame:
    return text.term_counts(polarity_documents(src), src.table("stop_words"), src.rows("stop_words"))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city reviewer's term counts in good and in bad reviews."""
    return _counts(inputs(spark, base_dir))


TF_IDF_WEIGHTS_SQL = f"WITH {TERMS_SQL} SELECT * FROM w"


def tf_idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term of every reviewer's good and bad reviews."""
    return text.tf_idf(_counts(inputs(spark, base_dir)))


USER_TERMS_TFIDF_SQL = f"WITH {TERMS_SQL} SELECT * FROM top"


def user_terms_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 50 TF-IDF terms per reviewer and polarity, for word clouds."""
    return text.top_terms(text.tf_idf(_counts(inputs(spark, base_dir))))


SCALE_TERMS_SQL = f"""
WITH {TERMS_SQL},
s AS (SELECT *, sqrt(size) AS s FROM top),
b AS (SELECT *, min(s) OVER (PARTITION BY user_id, polarity) AS lo, max(s) OVER (PARTITION BY user_id, polarity) AS hi FROM s)
SELECT user_id, polarity, text,
       CAST(CASE WHEN hi = lo THEN 10 ELSE floor(10 + 90 * ((s - lo) / (hi - lo))) END AS INTEGER) AS font
FROM b"""


def scale_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-cloud font sizes 10..100 of each reviewer's top terms."""
    return text.scale_terms(text.top_terms(text.tf_idf(_counts(inputs(spark, base_dir)))))


HEAVY_HITTER_TERMS_SQL = """
WITH docs AS (SELECT DISTINCT review_id, text FROM review),
stop AS (SELECT DISTINCT lower(trim(word)) AS term FROM stop_words),
occ AS (
  SELECT term FROM (SELECT unnest(regexp_extract_all(lower(coalesce(text, '')), '\\p{L}+')) AS term FROM docs)
  WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop)
),
c AS (SELECT term, count(*) AS count_estimate FROM occ GROUP BY term)
SELECT * FROM c WHERE count_estimate >= 0.001 * (SELECT sum(count_estimate) FROM c)"""


def heavy_hitter_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all term occurrences in review text."""
    src = inputs(spark, base_dir)
    reviews = src.table("review").select("review_id", "text").dropDuplicates(["review_id"])
    return text.heavy_hitters(reviews, src.table("stop_words"), src.rows("stop_words"))


REVIEW_PHRASES_SQL = rf"""
WITH {TERMS_SQL},
stretches AS (
  SELECT polarity, regexp_extract_all(stretch, '\p{{L}}+') AS words
  FROM (SELECT polarity, unnest(string_split_regex(lower(coalesce(text, '')), '[^\p{{L}}\x20\x09-\x0D]+')) AS stretch FROM docs)
),
pairs AS (
  SELECT polarity, words[i] AS word_1, words[i + 1] AS word_2
  FROM (SELECT polarity, words, unnest(range(1, len(words))) AS i FROM stretches)
),
kept AS (
  SELECT * FROM pairs WHERE length(word_1) > 1 AND length(word_2) > 1
  AND word_1 NOT IN (SELECT term FROM stop) AND word_2 NOT IN (SELECT term FROM stop)
),
counts AS (
  SELECT polarity, word_1, word_2, CAST(count(*) AS DOUBLE) AS a,
         CAST(sum(count(*)) OVER (PARTITION BY polarity, word_1) AS DOUBLE) AS b,
         CAST(sum(count(*)) OVER (PARTITION BY polarity, word_2) AS DOUBLE) AS c,
         CAST(sum(count(*)) OVER (PARTITION BY polarity) AS DOUBLE) AS n
  FROM kept GROUP BY 1, 2, 3
),
cells AS (
  SELECT *, unnest([a, b - a, c - a, n - b - c + a]) AS o,
         unnest([b * c / n, b * (n - c) / n, (n - b) * c / n, (n - b) * (n - c) / n]) AS e
  FROM counts WHERE a >= 5 AND a * n > b * c
)
SELECT polarity, word_1, word_2, CAST(a AS BIGINT) AS occurrences, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells GROUP BY polarity, word_1, word_2, a HAVING 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) >= 10.83"""


def review_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pairs that stand together more than chance explains, in good and in bad city reviews."""
    src = inputs(spark, base_dir)
    return phrases(polarity_documents(src), src.table("stop_words"), src.rows("stop_words"))
