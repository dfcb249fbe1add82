"""Apply operator requests, in order, to lots, draft orders and reorder policies."""
