"""Sell-through jobs: distributors' sales to outlets, sourced from manually maintained sheets."""
