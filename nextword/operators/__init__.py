"""DataFrame-in, DataFrame-out operators of the knowledge-base build and its
reports."""
