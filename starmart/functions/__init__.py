"""Column expressions for parsing raw text, numbers, dates and tiers. All run inside the JVM."""
