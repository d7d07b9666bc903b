"""Jobs that train and compare multiple models."""
