"""Incremental jobs on Structured Streaming that survive stops and restarts."""
