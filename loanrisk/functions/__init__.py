"""Column expressions: cleaning, labels, the normal distribution, scores and capital.

Everything here builds JVM-side Catalyst expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""
