"""Structured Streaming jobs: incremental discovery and incremental loading of code lists."""


def exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``.

    The file stream source takes its path as the base of partition discovery,
    which must be a folder; a glob lets a stream read a table stored as a
    single file as well as a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
