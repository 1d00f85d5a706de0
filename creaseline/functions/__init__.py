"""Shared column expressions for scoring rules, ratios and identifiers."""
