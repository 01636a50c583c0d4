"""Handwritten digit classification."""
