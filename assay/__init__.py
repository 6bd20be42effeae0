"""Spark-native applied analytics.

DataFrame operators and the jobs built from them: promotion A/B measurement,
invoice profiling and segment recommendations, incremental price ingestion with
time-series features and forecasts, tabular classifiers, and text work
(TF-IDF similarity, naive Bayes, word vectors, character and word sequence
datasets). Every job takes the folder holding its input tables as an argument
and returns a lazy DataFrame.
"""

__all__ = ["session"]
