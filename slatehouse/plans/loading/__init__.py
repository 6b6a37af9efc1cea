"""Jobs that write to the fact table: loading, auditing, publishing and maintenance."""
