"""Jobs over a lake folder: batch rebuilds, exports, audits, and the
``(spark, lake_dir)`` entry points of every query."""
