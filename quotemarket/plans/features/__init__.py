"""Jobs that derive, validate and encode model features."""
