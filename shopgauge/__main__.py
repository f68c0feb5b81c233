"""Entry point for `python -m shopgauge` and for `spark-submit`."""

from shopgauge.cli import main

if __name__ == "__main__":
    main()
