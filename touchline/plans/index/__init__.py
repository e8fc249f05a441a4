"""Attribution index delivery and maintenance."""
