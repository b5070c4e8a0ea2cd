"""Streaming and incremental upkeep of delivery totals and weekly spend."""
