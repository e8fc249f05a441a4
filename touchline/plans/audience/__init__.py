"""Audience selection and scheduling for follow-up messages."""
