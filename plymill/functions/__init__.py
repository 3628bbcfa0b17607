"""Column expressions over headers, movetext, move tokens and CSV lines. All run inside the JVM."""
