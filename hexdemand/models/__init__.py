"""Training, persistence and scoring of demand models."""
