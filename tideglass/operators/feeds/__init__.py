"""Parse raw feed messages and topic records into track table rows, and monitor consumer lag."""
