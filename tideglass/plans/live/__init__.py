"""Tables that are kept up to date from the ping streams."""
