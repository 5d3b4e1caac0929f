"""Semantic layer: metrics, dimensions and business queries over the two derived tables."""
