"""Column expressions that use only Spark built-ins, so they run in the JVM in both batch and streaming queries."""
