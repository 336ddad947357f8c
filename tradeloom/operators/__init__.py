"""Skew-tolerant DataFrame operators that stay parallel when one key or file holds a large share of the rows."""
