"""Review analytics and recommendations on Spark.

The package turns raw tables of businesses, reviewers and reviews into dense id
dictionaries, city review facts, dashboard aggregates, reviewer graphs, TF-IDF
word weights and ALS recommendations. Every operator is a function from
DataFrames to a DataFrame, so the same plan serves one user or all of them.
"""

__version__ = "0.1.0"
