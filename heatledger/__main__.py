"""Entry point for ``python -m heatledger`` and ``spark-submit``."""

from heatledger.cli import main

raise SystemExit(main())
