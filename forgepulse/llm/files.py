"""Files that tasks write to and read from the folder all executors share."""

from forgepulse.sources.files import committed, locate

__all__ = ["committed", "locate"]
