"""Run a document job from the command line: `python -m eigenmill.llm JOB DATA_DIR`."""

from eigenmill.cli import main
from eigenmill.llm import jobs

if __name__ == "__main__":
    main(available={name: getattr(jobs, name) for name in jobs.__all__})
