"""Builder and market trends over time."""
