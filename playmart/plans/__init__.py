"""Plans for loading deliveries through staging into the star schema, and for maintaining it."""
