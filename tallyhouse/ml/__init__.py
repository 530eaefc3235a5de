"""Fraud and campaign response models: features, training, scoring, metrics and explanations."""
