"""Structured Streaming jobs that keep listing results current as data arrives."""
