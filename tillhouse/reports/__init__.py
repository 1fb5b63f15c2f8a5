"""Read-only warehouse reports, implemented as DataFrame transformations."""
