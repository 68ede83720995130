"""Order-independent row checksum for detecting input changes."""

# Keep each term small enough to sum over trillions of rows without overflow.
_TERM_RANGE = 1 << 21


def build_checksum_term_sql(*columns: str) -> str:
    """Build the SQL expression for one row's contribution to the checksum of the given columns."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}) % {_TERM_RANGE}"
