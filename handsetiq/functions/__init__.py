"""Column expressions used by the operators; every one stays inside Spark's codegen."""
