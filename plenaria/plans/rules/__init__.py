"""Business rules, applied as audits of stored rows and as validation of incoming rows."""
