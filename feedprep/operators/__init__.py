"""Reusable DataFrame -> DataFrame steps the feeds are composed from."""
