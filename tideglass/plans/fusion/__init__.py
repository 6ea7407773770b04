"""Queries and jobs that correlate events with traffic and build the dashboard."""
