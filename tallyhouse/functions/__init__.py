"""Spark SQL expression builders. Each takes and returns SQL strings that are evaluated in the JVM."""
