"""Column expressions for time arithmetic and strict JSON parsing. All of them run in the JVM."""
