"""The SCD Type 2 user dimension: updates, validation and history queries."""
