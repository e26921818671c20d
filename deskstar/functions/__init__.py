"""Column expressions (all JVM-side, no Python UDFs) used across the library."""
