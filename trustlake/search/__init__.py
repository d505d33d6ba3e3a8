"""Free-text search over resolved person entities."""
