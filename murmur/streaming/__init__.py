"""Structured Streaming: topic source, the main job's branches, write budget, stateful aggregates, supervision."""
