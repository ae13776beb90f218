"""Training, inference and explainability for MLlib models."""
