"""Detection of click flooding, shared devices and other signs of attribution fraud."""
