"""Structured Streaming: the live tick pipeline, bounded replays and payload intake."""
