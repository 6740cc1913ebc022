"""courtline: a Spark-native engine for head-to-head match analytics.

Game logs from a current-season API feed and scraped season archives are reconciled into one
team-game table; pre-game features (rolling box-score means, form, streaks, rest, Elo ratings,
roster availability) are derived with DataFrame windows and joins; MLlib classifiers are trained
and compared; upcoming fixtures are scored for many leagues at once, in batch or as a stream.
"""

__all__ = ["config"]
