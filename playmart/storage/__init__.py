"""Storage layer: the warehouse for results and a shared scratch directory for temporary tables."""
