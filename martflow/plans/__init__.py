"""Business logic for the marts and reports, expressed as DataFrame transformations."""
