"""Column expressions built from Spark's own functions (all JVM-side, codegen-friendly)."""
