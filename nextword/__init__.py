"""nextword: next-word prediction tables from trigram corpora on Apache Spark.

The package reads trigram records, keeps those written in one alphabet, splits
the corpus into two folds, and gives every trigram a probability by two-fold
deleted estimation.  The result is a table ordered so that, for every pair of
leading words, the likeliest third word comes first.
"""

__version__ = "0.1.0"
