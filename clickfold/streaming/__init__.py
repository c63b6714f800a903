"""Structured Streaming jobs: stream scans, live enrichment, keyed profile state and sinks."""
