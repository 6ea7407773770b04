"""File handling and warehouse storage for scored change events."""
