"""Read, validate and stage extracts from an operational source system."""
