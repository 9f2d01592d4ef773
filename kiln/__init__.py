"""kiln: Spark jobs for machine-learning data preparation, scoring and evaluation.

Operators take DataFrames and column names and return DataFrames; plans bind
operators to named input tables; streaming holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
