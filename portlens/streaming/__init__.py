"""Incremental jobs: streamed loads, daily counts and profile upserts."""
