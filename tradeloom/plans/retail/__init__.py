"""Sell-out, stock and market share data supplied by the retail chains."""
