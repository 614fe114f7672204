"""Running counts per calendar day."""
