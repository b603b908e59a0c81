"""Classifiers for the processing class, with feature attribution and model persistence."""
