"""Machine learning models for graph, message and text data. All use fixed seeds for reproducibility."""
