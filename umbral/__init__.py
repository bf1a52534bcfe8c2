"""umbral: monthly social-security threshold classification of platform-worker earnings on Spark.

Every job is a plain DataFrame transformation built from Spark's built-in column
expressions, so Catalyst prunes columns, pushes period filters into the Parquet
scan and keeps the rule chain inside whole-stage code generation.
"""

from umbral.params import DEFAULT_PARAMS, ThresholdParams

__all__ = ["DEFAULT_PARAMS", "ThresholdParams"]
