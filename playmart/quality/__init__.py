"""Data quality checks for the warehouse, incoming deliveries and play-to-catalog match rates."""
