"""Structured Streaming versions of the keyed loads, with sinks that make replays harmless."""
