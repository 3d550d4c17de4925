"""idlecore: HPC job accounting and efficiency analytics on Spark.

From scheduler job records and GPU telemetry it works out how much reserved
CPU and GPU time went unused, by user, account, queue, state, job type and
runtime; attaches GPU utilization to jobs with an interval join; scopes
results by role; builds monthly digests; and keeps the job table current with
batch and streaming refreshes. Every operator maps DataFrames to DataFrames.
"""

__version__ = "0.1.0"
