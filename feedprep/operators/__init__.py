"""DataFrame-to-DataFrame steps of example building, encoding and batching."""
