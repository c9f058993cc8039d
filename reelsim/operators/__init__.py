"""Relational steps of model training and scoring, as DataFrame functions."""
