"""Storage layer: the lake's folder layout, versioned tables and shared scratch space."""
