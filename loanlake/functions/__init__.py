"""Column expressions built from native Spark functions. Results are the same with ANSI mode on or off."""
