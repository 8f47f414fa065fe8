"""Training, tuning and scoring of tree models, either per stock or pooled across all stocks."""
