"""DataFrame-to-DataFrame operators of the evidence pipelines."""
