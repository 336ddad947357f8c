"""Sell-in: all trade and online sales, from the monthly report to the production tables."""
