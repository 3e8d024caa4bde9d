"""editstream: Spark jobs for feeds of wiki edit events.

The package turns raw topic messages (JSON envelopes or ``channel,user`` lines)
into typed edit tables, counts activity per user in tumbling windows, picks out
bursts and keeps global running totals that survive restarts. Every operator is
a ``DataFrame -> DataFrame`` function built from Spark's own column expressions,
so the same code serves batch backfills and Structured Streaming.

Layout:

- ``sources``: reading captured or live topics, the typed edit archive, and
  publishing text back to a topic or folder.
- ``functions``: column expressions (UTF-8 repair, envelope parsing, the edit
  line grammar, flags, text rendering, address tests).
- ``operators``: reusable relational building blocks (window counts, global and
  segmented running totals, top-k, sessions, sketches, components, audits).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: checkpointed streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
