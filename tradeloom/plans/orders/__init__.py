"""Process online orders from warehouse reports."""
