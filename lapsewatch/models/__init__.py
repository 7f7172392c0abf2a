"""Feature preparation, training, scoring and explanations for the risk models."""
