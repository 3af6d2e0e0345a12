"""Command line: ``python -m userfeed <job> --tables DIR --warehouse DIR [--date YYYY-MM-DD]``."""

from userfeed.cli import main

main()
