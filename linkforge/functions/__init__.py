"""Column expressions shared by all operators (JVM-side, codegen friendly)."""
