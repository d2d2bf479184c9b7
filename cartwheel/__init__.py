"""cartwheel: Spark jobs for an online-shop event lakehouse.

Broker messages are decoded into a raw Bronze table, cleaned and deduplicated
into Silver, checked against data-quality rules, and aggregated into Gold
sales tables. The same DataFrame transforms serve batch jobs and Structured
Streaming. Table maintenance audits (snapshot expiry, orphan files,
compaction) run as set-based Spark jobs over storage inventories.

Sub-packages:

* ``functions``  -- column expressions (time parsing, exact money sums, ranking)
* ``sources``    -- schemas, table lookup, broker and CSV readers and writers
* ``operators``  -- DataFrame -> DataFrame transforms (refine, sales, profile,
                    live figures, quality, maintenance)
* ``plans``      -- batch jobs that read and write tables, and the
                    ``(spark, lake_dir)`` entry points over a folder of tables
* ``streaming``  -- the Bronze, Silver and Gold streams and stream helpers
"""

__version__ = "0.1.0"
