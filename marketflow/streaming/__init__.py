"""Structured Streaming: the per-ticker count window and the tick pipeline."""
