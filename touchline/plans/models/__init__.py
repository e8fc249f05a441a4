"""Models trained on clicks and registrations."""
