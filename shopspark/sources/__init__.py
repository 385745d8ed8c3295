"""Reading shop tables and publishing derived tables."""
