"""Conference audience analytics: participant origin, attendance frequency and audience overlap."""
