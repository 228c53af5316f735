"""Structured Streaming jobs: continuous epoch activity and nightly summaries."""
