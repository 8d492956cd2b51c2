"""Demand models: training, persistence, scoring, evaluation and forecasting."""
