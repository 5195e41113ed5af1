"""Column expressions used inside the operators; all stay JVM-side."""
