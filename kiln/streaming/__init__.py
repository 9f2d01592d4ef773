"""Structured Streaming jobs: scoring, alerts and keyed rolling state over file streams."""
