"""Layered batch analytics on Spark.

``layerkit`` loads landing files into bronze tables, decodes, dates and
filters them into silver tables, aggregates and enriches them into gold
tables, and checks every layer for emptiness, missing values and repeated
keys before the next layer is built.  Every operator is a function of
DataFrames built from Spark's own expressions, so Catalyst plans the work
and it scales with the cluster.

Subpackages:

* ``sources``   - file scans, the versioned table store, code-label text.
* ``functions`` - column expressions (token splits, day numbers, names).
* ``operators`` - decoding and enrichment joins, profiling, quality
  contracts, sketches and sampling.
* ``plans``     - the traveller-arrivals jobs composed from the above.
* ``streaming`` - the same jobs fed incrementally by Structured Streaming.
"""

__version__ = "0.1.0"
