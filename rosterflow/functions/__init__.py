"""Column expressions for text, numbers, dates and people. All of them run in the JVM."""
