"""``python -m tillwise`` runs the command-line entry points."""

from tillwise.cli import main

main()
