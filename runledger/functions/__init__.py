"""Column expressions: JSON access, coercions and formatting.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so it runs inside the JVM with whole-stage code generation.
"""
