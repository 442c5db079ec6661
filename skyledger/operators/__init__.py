"""DataFrame-to-DataFrame transformations. They do not write to output tables."""
