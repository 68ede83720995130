"""General-purpose DataFrame operators that remain exact and parallel regardless of data skew."""
