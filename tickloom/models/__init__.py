"""Training, scoring and storage for the anomaly forests and the price model."""
