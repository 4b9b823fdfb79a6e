"""clinmart: Spark jobs that turn raw HR and clinical encounter extracts into
trustworthy workforce and activity metrics.

Layout:

* ``clinmart.functions`` -- Column-to-Column helpers (text cleaning, money and
  identifier parsing, exact rounding, labels).
* ``clinmart.operators`` -- reusable DataFrame operators (latest version per
  key, deduplication, group-mode lookups, peer benchmarks, ranks, data-quality
  check kinds).
* ``clinmart.sources`` -- declared schemas, readers and table sinks.
* ``clinmart.plans`` -- the staging, intermediate and mart models, quality
  suites, investigations, reports and the build / refresh entry points.
* ``clinmart.streaming`` -- Structured Streaming variants of the staging,
  monthly volume and quality jobs.
* ``clinmart.jobs`` -- one function per published query, taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
