"""Column-level building blocks: parsing, calendar arithmetic, arrays, vectors and regression."""
