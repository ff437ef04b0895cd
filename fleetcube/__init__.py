"""fleetcube: rental-fleet analytics on Spark.

Turns normalised vehicle-rental records (cars, three catalogs, offices,
pickups and returns) into audited, published summaries of whole rental
days, using only DataFrame operations that scale out on a cluster.
"""

__version__ = "0.1.0"
