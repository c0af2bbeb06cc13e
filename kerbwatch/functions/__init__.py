"""Column expressions for the text formats in raw ticket data. All of them run in the JVM."""
