"""End-to-end jobs that build attribution tables from the two feeds."""
