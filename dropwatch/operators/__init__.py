"""DataFrame operators: validation, windows and lateness, aggregation, classification, delivery."""
