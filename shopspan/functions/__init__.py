"""Column expressions for fields in the public datasets. All of them run in the JVM."""
