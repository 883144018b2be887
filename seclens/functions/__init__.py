"""Column expressions, all evaluated JVM-side inside whole-stage code generation."""
