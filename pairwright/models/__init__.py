"""Duplicate classifiers, hyperparameter search and neural network training."""
