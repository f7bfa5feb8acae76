"""Column -> Column helpers.  Everything here is a built-in Spark expression, so
it stays in the JVM and inside whole-stage code generation."""
