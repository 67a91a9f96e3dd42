"""Entry point for `python -m coursemill` and `spark-submit`."""

from coursemill.cli import main

if __name__ == "__main__":
    main()
