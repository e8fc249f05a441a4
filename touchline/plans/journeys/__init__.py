"""Attribution models that consider all clicks before a registration."""
