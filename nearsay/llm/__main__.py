"""Entry point for ``python -m nearsay.llm``."""

from nearsay.cli import main
from nearsay.llm import commands

if __name__ == "__main__":
    main(module=commands)
