"""Column expressions used across the reports; all run inside Spark's codegen."""
