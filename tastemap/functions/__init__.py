"""Column expressions: numbers from text, text cleaning, sentiment signing, prices.

All are built-in Spark expressions, so they run inside whole-stage codegen on
the JVM with no Python round trip.
"""
