"""Performance reports for creatives, campaigns and channels."""
