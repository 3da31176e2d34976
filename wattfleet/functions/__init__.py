"""Scalar expression helpers. Each takes and returns Spark SQL strings, so plans with many measures build quickly."""
