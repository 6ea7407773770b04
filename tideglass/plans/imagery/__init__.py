"""Queries and jobs for satellite imagery."""
