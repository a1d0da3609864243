"""Column expressions: built-in Spark functions only, independent of locale and time zone."""
