"""Ratings, networks and predictive models fitted to the base tables."""
