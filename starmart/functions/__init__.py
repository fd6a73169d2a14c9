"""Column expressions for cleaning, parsing, classification and measures. All run in the JVM."""
