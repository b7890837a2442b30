"""Entry point for `python -m rxtally` and `spark-submit`."""

from rxtally.cli import main

if __name__ == "__main__":
    main()
