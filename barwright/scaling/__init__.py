"""Skew-resistant window functions, joins and order statistics."""
