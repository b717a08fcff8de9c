"""Models trained on purchase histories."""
