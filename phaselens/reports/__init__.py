"""The nine standard questions about a trace, and the job that writes their eleven reports."""
