"""Column functions. All modules except ``mapping`` use native Spark expressions and run in the JVM."""
