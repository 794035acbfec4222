"""Training, tuning and inference for the direction classifiers."""
