"""Names for working columns that no column of the caller's table has."""


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no name in ``taken`` equals it (case ignored)."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted = "_" + wanted
    return wanted
