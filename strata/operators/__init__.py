"""Reusable DataFrame operators. None of them names a real column."""
