"""Graph jobs that follow transitive links between requests, organizers or participants to any depth."""
