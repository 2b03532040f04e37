"""``python -m forgepulse <job> --tables DIR``: see ``forgepulse.cli``."""

from forgepulse.cli import main

main()
