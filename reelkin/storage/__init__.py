"""Job storage: scratch tables, versioned tables, quarantine and reports."""
