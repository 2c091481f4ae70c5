"""Column expressions: payload decoding, lenient number parsing, flags and band labels.

All of them are built from Spark's own functions, so they run inside whole-stage code
generation and never call back into Python.
"""
