"""Skew-resistant DataFrame operators that Spark does not provide."""
