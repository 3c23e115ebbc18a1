"""Run a job with ``python -m keyloom`` or ``spark-submit keyloom/__main__.py``."""

from keyloom.cli import main

if __name__ == "__main__":
    main()
