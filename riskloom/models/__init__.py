"""Supervised credit risk and fraud models, with feature encoding and model explanations."""
