"""Column expressions shared across jobs. All use built-in Spark functions, so they run in the JVM."""
