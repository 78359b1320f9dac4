"""loanrisk: credit-risk analytics for loan portfolios on Apache Spark.

The package turns loan tapes, stored model scores and frozen model tables into
labels, weight-of-evidence features, default and loss-given-default models,
scorecards, lending decisions, expected loss and regulatory capital.  Every
operator is a DataFrame (or MLlib / Structured Streaming) job; only bounded
model state (bin tables, coefficients, p x p matrices) ever reaches the driver.

Layout
------
- ``sources``   reading tables, current-loan resolution, model store, portfolio columns
- ``functions`` column expressions (cleaning, labels, normal distribution, scores, capital)
- ``operators`` table operators (binning, metrics, selection, fitting, loss, profiling)
- ``plans``     end-to-end jobs that read a folder of tables and return a DataFrame
- ``streaming`` Structured Streaming jobs that survive restarts
"""

__version__ = "0.1.0"
