"""dinerank: restaurant review analytics and recommendation on Spark.

The library reads a business catalogue and its reviews, selects restaurants
and a region, finds the users who return across a holdout period, hashes
string ids to 32-bit keys, splits ratings reproducibly, tunes an
explicit-feedback ALS model and ranks each returning user's best unvisited
regional restaurants beside the stars they later gave.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so one distributed plan serves all users.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
