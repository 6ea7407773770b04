"""Schema definitions, and readers and writers for tables, topics, archives and event files."""
