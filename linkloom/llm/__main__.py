import sys

from linkloom.llm.cli import main

sys.exit(main())
