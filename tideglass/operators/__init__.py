"""DataFrame-to-DataFrame operators, grouped by domain and independent of input storage."""
