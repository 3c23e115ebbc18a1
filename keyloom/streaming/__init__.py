"""Structured Streaming jobs. Each processes all available data, checkpoints its progress and stops.

Late data is always accepted, so there are no watermarks. Every job produces the same result regardless of
input order, micro-batch boundaries or replays after a restart.
"""
