"""Read-only reports on the sales warehouse. Each takes a session and a location and returns a DataFrame.

Facts are counted as stored, including duplicates and returns, provided their keys match the
dimensions that the report uses. Reports that also need source data read it from the same location
unless `source_location` is given.
"""
