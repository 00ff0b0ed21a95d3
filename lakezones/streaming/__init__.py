"""Structured Streaming jobs: landed files into silver, and delay-report streams."""
