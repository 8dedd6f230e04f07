"""Training frame, features and the MLlib popularity forest."""
