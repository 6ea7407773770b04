"""Queries over the vessel and aircraft track tables."""
