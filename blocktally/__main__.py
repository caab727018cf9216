"""CLI entry point for `python -m blocktally` and `spark-submit`."""

from blocktally.cli import main

if __name__ == "__main__":
    main()
