"""Parking-availability analytics on Spark.

Observations of free lots per car park and lot type arrive from a polled feed, a message topic,
a JSON lake or archived snapshots. This package loads them into a day-partitioned raw table,
cleans and deduplicates them into a staging model, builds a dimension, a fact and reports from it,
answers dashboard and forecasting questions, and runs data-quality checks - all as DataFrame and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
