"""Command-line entry point: `python -m sanimart JOB SOURCE [options]`."""

from sanimart.cli import main

if __name__ == "__main__":
    main()
