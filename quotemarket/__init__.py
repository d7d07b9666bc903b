"""Market-price analytics for motor insurance quotes on Apache Spark.

The package provides column expressions (``functions``), DataFrame transformations (``operators``), readers and stores
(``sources``), competitor ML models (``models``), streaming jobs (``streaming``), and built-in jobs that run on a
directory of tables (``plans``).
"""

__version__ = "0.1.0"
