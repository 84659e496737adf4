"""Column expressions. Each takes and returns native ``Column`` objects, so
they stay inside whole-stage code generation; none is a Python UDF."""
