"""Entry point for ``python -m keyloom.llm <job>``."""

from keyloom.llm.cli import main

if __name__ == "__main__":
    main()
