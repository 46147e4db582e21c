"""storelens: e-commerce analytics on Spark.

Turns an apparel shop's click logs, order messages, change capture and
warehouse tables into sales dashboards, clickstream metrics, moderation
verdicts, user profiles and labels, and product and retention reports.

Layout:

- ``functions``  column expressions shared by batch and stream jobs
- ``sources``    decoding of raw inputs (JSON feeds, envelopes, text exports)
- ``operators``  reusable DataFrame operators (range joins, cumulative
  windows, keyed merges, session folding, throttling)
- ``plans``      DataFrame -> DataFrame business jobs, one per report
- ``sinks``      idempotent writers (keyed upserts, quarantine, text feeds)
- ``streaming``  Structured Streaming forms of the live jobs
- ``jobs``       entry points taking ``(spark, tables_dir)``
"""

BUSINESS_TZ = "Asia/Shanghai"
