"""Pipeline health monitoring: layer sizes, freshness, volume and alerting."""
