"""etoile: build and publish a star-schema grade warehouse with Spark.

Operators are plain DataFrame functions (``etoile.operators``), built from
column expressions (``etoile.functions``), read from source tables
(``etoile.sources``), published through atomic table swaps
(``etoile.sinks``), composed into jobs and named reports (``etoile.plans``),
with the grade-entry feed handled by Structured Streaming
(``etoile.streaming``).
"""

__version__ = "0.1.0"
