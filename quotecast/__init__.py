"""Spark jobs for daily price series.

The package turns landed quote pages, feed polls and bar loads into a clean
per-symbol bar history, derives session features, fits and stores one linear
model per symbol, writes dated prediction runs and evaluates them once the
actual session bar exists.  A small set of sales reports (a fact table joined
to a product dimension) rides along.

Layout:

* ``sources``   -- declared table schemas, readers and writers (snapshots,
  run partitions, append-only logs, stored models).
* ``functions`` -- column expressions: rounding rules, Unicode trimming,
  number and date parsing, HTML class-token extraction.
* ``operators`` -- DataFrame-to-DataFrame building blocks (latest-load
  dedup, features, grouped least squares, validation, evaluation).
* ``plans``     -- the jobs themselves, each a function of a table root.
* ``streaming`` -- incremental versions of the ingest and evaluation jobs
  on Structured Streaming with checkpointed progress.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
