"""Daily data marts over a social network's event log, built on Spark.

The event log holds messages, reactions and subscriptions.  The library turns it
into marts: tags that are candidates for verification, each user's top posted,
liked and disliked tags, the interests of a user's contacts and subscribed
channels, travel history and city activity, and nearby-friend recommendations.

Every mart is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans the shuffles.  Input and output locations are always arguments.
"""

__all__ = ["schemas", "session"]
