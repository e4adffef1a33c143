"""Entry point for ``python -m halfstar.llm JOB DATA_DIR [options]``."""

from halfstar.cli import main
from halfstar.llm import jobs

main(modules=[jobs])
