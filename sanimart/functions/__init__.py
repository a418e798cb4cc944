"""Column expressions built only from native Spark functions, so rows never leave the JVM."""
