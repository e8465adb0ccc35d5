"""lossdev: insurance loss development and reserving on Spark.

Raw claim, payment and premium extracts are checked, cleaned with a full
audit trail and turned into paid development triangles; ultimates are
projected by Chain Ladder, Expected Claims and Bornhuetter-Ferguson, stressed
for tail and inflation, and used to value an adverse development cover. Runs
are kept as an append-only history and portfolio KPIs are served from the
marts. Every step is a DataFrame operation over all accounts at once.
"""

from lossdev.config import DEFAULT, BookConfig

__all__ = ["BookConfig", "DEFAULT"]
