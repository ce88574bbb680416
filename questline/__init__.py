"""Live-service game analytics on Spark.

Turns raw player, session, transaction, release, score, review and marketing
tables into cleaned tables, dimensions, facts and reports, all expressed as
DataFrame plans so Catalyst and the cluster do the heavy lifting.
"""

from questline.config import Config

__all__ = ["Config"]
