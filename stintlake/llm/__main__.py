"""Run one corpus operator: ``python -m stintlake.llm COMMAND DOCUMENTS OUTPUT``."""

from stintlake.llm.cli import main

if __name__ == "__main__":
    main()
