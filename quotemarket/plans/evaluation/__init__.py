"""Jobs that evaluate models using their stored predictions."""
