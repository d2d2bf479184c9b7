"""Schemas, table lookup, and the broker and CSV sources and sinks."""
