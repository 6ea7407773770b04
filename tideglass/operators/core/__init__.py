"""Join, numbering, sequence and graph operators that tolerate skew (a third of rows on one key)."""
