"""CLI entry point for `python -m streamlearn` and `spark-submit`."""

from streamlearn.cli import main

if __name__ == "__main__":
    main()
