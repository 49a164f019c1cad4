"""Fit, tune, score and save the four classifier families."""
