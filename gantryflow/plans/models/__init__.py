"""Models trained on stored passages."""
