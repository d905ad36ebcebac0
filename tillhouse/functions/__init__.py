"""Column expressions for local time, JSON documents and numbers. All of them run inside the JVM."""
