"""Jobs that process the known loadings included in competitor prices."""
