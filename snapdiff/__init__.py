"""snapdiff: change detection over periodically captured snapshots, on Spark.

A monitor polls feeds (who starred a repository, its downloads, a package's
install counts, ...) and lands each poll's full listing. snapdiff compares
every committed poll with the one before it, for any number of targets at
once, turns the differences into alerts and delivers them to chat webhooks.
It also audits a cloud inventory against the resources a deployment declares.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work spreads over the cluster; rows never pass through the driver.
"""

__version__ = "0.1.0"
