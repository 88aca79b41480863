"""Column expressions. All run in the JVM except Unicode NFC normalization."""
