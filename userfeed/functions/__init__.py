"""Column-level functions: labels, lenient JSON coercion, dates, passwords."""
