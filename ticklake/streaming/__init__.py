"""Structured Streaming jobs: enrichment, VWAP bars, spike alerts and the price board."""
