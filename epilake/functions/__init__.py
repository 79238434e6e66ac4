"""Column expressions that use only built-in Spark SQL and never raise on malformed input in ANSI mode."""
