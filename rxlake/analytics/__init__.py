"""Estimates and models: identity resolution, customer segmentation, product reach, demand and lead times."""
