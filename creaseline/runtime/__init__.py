"""Cluster runtime utilities: sessions, shared scratch space and parallelism."""
