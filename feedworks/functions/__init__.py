"""Column expressions: counter cells, dates, text and JSON helpers.  All run JVM-side."""
