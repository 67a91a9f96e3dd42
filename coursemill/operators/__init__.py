"""General-purpose, skew-tolerant DataFrame operators that do not require a key's rows to fit in one task."""
