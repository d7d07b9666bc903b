"""Jobs that train, apply and explain competitor models."""
