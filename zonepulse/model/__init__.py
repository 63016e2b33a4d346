"""Training, scoring, explainability and tuning for the gradient-boosted demand model."""
