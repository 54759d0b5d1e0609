"""Reusable DataFrame -> DataFrame transformations."""
