"""Graph analyses of rides between locations."""
