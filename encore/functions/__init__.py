"""Column-level building blocks: JSON record access, time conversion, sizes and keys."""
