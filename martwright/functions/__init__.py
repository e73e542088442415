"""Column expressions for dates, money and CSV text. All of them run inside the JVM."""
