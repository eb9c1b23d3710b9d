"""Graph algorithms over edge tables with ``src`` and ``dst`` columns."""
