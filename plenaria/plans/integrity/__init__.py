"""Read-only audits that report violations of the declared types, keys and foreign keys."""
