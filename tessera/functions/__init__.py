"""Column expressions: each function takes and returns pyspark Columns, so it stays in generated code."""
