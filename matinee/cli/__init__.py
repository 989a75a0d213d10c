"""Command-line interface: ``python -m matinee <command>``."""
