"""Delivery analytics by product, station and owner, including comparisons against orders."""
