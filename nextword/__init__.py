"""Next-word knowledge base on Spark.

Builds interpolated trigram statistics and next-word scores from yearly 3-gram
records (or raw documents), and answers, audits and profiles the result.
Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own expressions, so Catalyst plans the work and the same code runs locally or
on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
