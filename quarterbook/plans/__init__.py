"""Batch pipeline stages, from listing pages to the warehouse load."""
