"""valuelens: price/performance analytics for model catalogues on Apache Spark.

The library cleans raw catalogue, benchmark-score and price landings into
current tables, ranks models by benchmark score per dollar, tracks price
changes, validates loads and measures how stable a ranking is with a
distributed bootstrap. Every operator is a function over Spark DataFrames
built from Spark's own expressions.
"""

__version__ = "0.1.0"
