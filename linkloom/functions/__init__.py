"""Column expressions. Everything here is built from Spark built-ins and runs in the JVM."""
