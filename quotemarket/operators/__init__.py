"""DataFrame transformations that take DataFrames and settings, independent of paths and table names."""
