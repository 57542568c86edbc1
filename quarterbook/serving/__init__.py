"""Serving layer for the dashboard: search, pagination, details, history and exports."""
