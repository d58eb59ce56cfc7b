"""Data-parallel training of classification heads, and training run artifacts."""
