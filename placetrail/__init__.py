"""placetrail: geo-social analytics on Spark DataFrames.

Assigns location-tagged social events to their nearest place, derives each
user's current place, home place, visits and local time, counts activity and
registrations per place by week and month, and suggests friends among nearby
users who share a channel but never messaged each other.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, so Catalyst plans and optimises the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
