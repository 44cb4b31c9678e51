"""Column expressions shared by the warehouse models (all JVM-side built-ins)."""
