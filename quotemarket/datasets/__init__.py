"""Modelling datasets: per-source preprocessing and the dataset version registry."""
