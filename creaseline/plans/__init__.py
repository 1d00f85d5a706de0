"""Batch jobs that combine sources, operators and sinks: rebuilds, merges and releases."""
