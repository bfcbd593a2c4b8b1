"""Structured Streaming jobs: feeds ingested as they arrive, with the stored
tables as state, and the outputs that follow them."""
