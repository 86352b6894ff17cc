"""Models trained on shop data, each evaluated on holdout data against a simple baseline."""
