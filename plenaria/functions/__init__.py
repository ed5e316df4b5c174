"""Column expressions for text, dates and messages. All of them run inside the JVM."""
