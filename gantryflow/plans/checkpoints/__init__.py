"""The checkpoint table: loading it, auditing it and looking up coordinates in it."""
