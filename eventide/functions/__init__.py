"""Column expressions: record decoding and encoding, strict number parsing and
epoch-time helpers. They are plain Spark expressions, so they run inside
whole-stage code generation and work unchanged on tables and streams."""
