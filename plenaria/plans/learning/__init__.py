"""Models trained on past conferences. Training is deterministic for a given input."""
