"""Multi-step jobs with idempotent steps that are safe to rerun after an interruption."""
