"""Correlate change events with nearby vessel and aircraft traffic."""
