"""keyflow: keyed analytics over sensor readings and text feeds on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions (``operators``),
readers for the raw feeds (``sources``), column expressions (``functions``),
stateful stream operators and sinks (``streaming``), and ready-made jobs that
combine them (``plans``).  Every job is declared with the DataFrame API so that
Catalyst plans the shuffles, pushes filters into the scans and keeps the work
inside whole-stage code generation; Python runs only where Spark has no
built-in operator, such as per-arrival output of a keyed stream.
"""

__version__ = "0.1.0"
