"""Data sources: broker topics, text files and stored tables, and the messages and events parsed from them."""
