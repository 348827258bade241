"""citetree: subject-heading analytics for literature citations on Apache Spark.

Citations carry subject headings (descriptor ids). A vocabulary file places each
descriptor at one or more nodes of a hierarchy written as dotted paths such as
``A11.251.210``. The library turns citations into annotations (one row per
heading and per node it reaches, ancestors included) and rolls them up into
per-node distinct-citation reports, plus the data-quality, history, streaming
and approximate jobs that a team maintaining such a pipeline runs.

Every job is a function from DataFrames to DataFrames built from Spark's own
readers, expressions, joins and aggregates; only ``citetree.sources`` and the
job runners in ``citetree.plans`` / ``citetree.streaming`` touch files.
"""

__version__ = "0.1.0"
