"""Structured Streaming jobs: Bronze ingest, the Silver stream with its
purchase-feed side output, Gold window sales, stream deduplication and live
dashboard totals. Every query checkpoints its offsets and state, so a stop
and restart neither loses nor repeats input."""
