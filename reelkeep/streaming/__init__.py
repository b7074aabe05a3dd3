"""Structured Streaming jobs: continuous feed loads, person writes and log appends."""
