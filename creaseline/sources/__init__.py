"""Readers for match files, identity policies, stored tables and the live feed."""
