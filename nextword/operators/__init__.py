"""DataFrame-to-DataFrame operators of the estimator."""
