"""Column-level helpers: text splitting, strict number parsing, epoch
rendering, seeded draws and JSON field access.  All of them build Spark
expressions, so they run inside whole-stage code generation."""
