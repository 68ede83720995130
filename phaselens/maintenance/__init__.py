"""Jobs that load, validate and correct the stored trace."""
