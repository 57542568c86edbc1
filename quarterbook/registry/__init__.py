"""Insurer registry entries, change history and corporate groups."""
