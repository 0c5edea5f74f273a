"""Entry point for `python -m chirplake` and `spark-submit`."""

from chirplake.cli import main

if __name__ == "__main__":
    main()
