"""fundlake: Spark jobs for investment-fund position reports.

The library ingests monthly fund position reports whose fund and date live only
in the file name, keeps a consolidated positions table that can be refreshed
idempotently, reconciles every holding against the last known reference price,
and ranks funds by monthly rate of return.  Every job is a DataFrame plan, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.5.0"
