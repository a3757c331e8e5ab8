"""Scalar expressions for text, money and timezone-naive timestamps, all evaluated in the JVM."""
