"""Jobs that profile and compare the raw quotes."""
