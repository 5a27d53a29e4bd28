"""CLI entry point: run `python -m bankstrata` or pass this file to `spark-submit`."""

from bankstrata.cli import main

if __name__ == "__main__":
    main()
