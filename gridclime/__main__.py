"""Entry point for `python -m gridclime` and `spark-submit`. See `gridclime.cli`."""

from gridclime.cli import main

if __name__ == "__main__":
    main()
