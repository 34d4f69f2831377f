"""Column expressions for log record fields. All of them run inside the JVM."""
