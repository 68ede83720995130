"""Models trained on the trace and the scheduler log."""
