"""Incremental jobs on Structured Streaming, each with a checkpoint so restarts lose and double nothing."""
