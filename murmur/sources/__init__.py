"""Reading landed tables by name from a folder."""
