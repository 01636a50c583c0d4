"""Multi-label toxicity classification of forum comments."""
