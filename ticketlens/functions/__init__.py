"""Column expressions that clean the raw ticket text; all are native Spark expressions."""
