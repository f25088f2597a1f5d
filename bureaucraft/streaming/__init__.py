"""Incremental jobs: Structured Streaming over arriving rows, and a resumable daily refresh."""
