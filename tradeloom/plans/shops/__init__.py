"""Pipelines for online orders exported by the marketplace shops."""
