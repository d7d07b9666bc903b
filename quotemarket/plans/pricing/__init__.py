"""Jobs that compute our own price and report its market position."""
