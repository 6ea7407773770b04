"""Queries and jobs for the change event warehouse."""
