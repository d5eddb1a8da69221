"""Trained models: the SVD basis, boosted trees and their hyperparameter tuning."""
