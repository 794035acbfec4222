"""SQL expressions for time, rolling statistics, indicators, labels and scores."""
