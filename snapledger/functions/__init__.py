"""Column expressions for text, numbers, dates and HTTP responses. All run inside the JVM."""
