"""Standard per-conference metrics, computed for all conferences at once."""
