"""Jobs that estimate market prices for real customers."""
