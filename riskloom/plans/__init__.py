"""Payment jobs that compose operators with domain-specific columns and settings."""
