"""perkline: a Spark-native ELT and data-quality engine for employee-benefit spending.

Raw employee, benefit-account and transaction loads are profiled and gated on
their schema, cleaned into staged tables, joined into an enriched transaction
table, split into accepted facts and a quarantine of rejected rows, and shaped
into dimensions and reports. Every step is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the whole chain
and the same code runs on a laptop or a cluster.

Packages:

* ``perkline.functions``  -- column expressions (trimming, masking, casts, money sums)
* ``perkline.sources``    -- raw tables, delivered CSV feeds and table sinks
* ``perkline.operators``  -- generic operators (exclusion joins, rules, profiles,
  checks, upserts, sketches, graph components, sampling)
* ``perkline.plans``      -- the benefits models, reports, audits and the refresh job
* ``perkline.streaming``  -- Structured Streaming forms of the transaction split,
  running reports and feed ingestion
* ``perkline.jobs``       -- one entry function per named query, taking
  ``(spark, data_dir)``
"""

__version__ = "0.1.0"
