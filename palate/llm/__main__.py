"""Run a corpus job from the command line: ``python -m palate.llm --help``."""

from palate.cli import main
from palate.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
