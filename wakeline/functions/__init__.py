"""Scalar column expressions, all evaluated natively in the JVM."""
