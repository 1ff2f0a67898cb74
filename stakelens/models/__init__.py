"""Models trained on the ownership graph. Feature extraction and training both run on Spark."""
