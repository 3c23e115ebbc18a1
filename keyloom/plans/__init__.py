"""Batch jobs. Each takes its sources, a target and a quarantine, and is safe to rerun."""
