"""Column expressions for study data. All use built-in Spark functions, so they run in the JVM."""
