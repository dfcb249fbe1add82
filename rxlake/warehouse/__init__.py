"""The gold layer: staging, dimensions, facts, quality checks, balances and reorder drafts."""
