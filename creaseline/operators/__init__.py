"""DataFrame-to-DataFrame transformations that take no paths and publish no output tables."""
