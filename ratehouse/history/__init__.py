"""Version history of quotes and currency attributes, which the warehouse otherwise overwrites."""
