"""Column expressions. All use Spark built-in functions and never raise on invalid values."""
