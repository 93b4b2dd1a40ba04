"""Read-only queries. Each takes a Spark session and a delivery's data directory.

They only wire sources to `termwatch.analytics`, where the business logic is documented.
"""
