"""Shapley-value explanations of model scores."""
