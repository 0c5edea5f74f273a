"""Entry point for `python -m chirplake.llm` and `spark-submit`."""

from chirplake.llm.cli import main

if __name__ == "__main__":
    main()
