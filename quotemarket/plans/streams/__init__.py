"""Jobs that run streaming queries over stored tables."""
