"""Predictions and training logs from externally trained models."""
