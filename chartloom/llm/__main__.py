"""Run one corpus job from the command line: ``python -m chartloom.llm JOB DATA_DIR``."""

from chartloom.cli import main
from chartloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
