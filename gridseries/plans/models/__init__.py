"""Jobs for feature preparation, model training, evaluation and forecasting."""
