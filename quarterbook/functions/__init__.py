"""Column expressions for filing data. All run natively in the JVM, without Python UDFs."""
