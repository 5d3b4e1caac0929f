"""General tools for work at scale: shared storage, size checks, skew-safe joins and sorts."""
