"""Satellite imagery operators, from product catalogue search to patch-level change scoring."""
