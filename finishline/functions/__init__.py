"""Column expressions (JVM-side) and the per-page HTML helper."""
