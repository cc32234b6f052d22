"""DataFrame-to-DataFrame operators over the landed logs and derived tables."""
