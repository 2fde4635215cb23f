"""Column functions for dates, numbers and text. All of them run in the JVM, without Python UDFs."""
