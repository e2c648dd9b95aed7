"""Trial runs: see exactly what a writing job would do, without letting it near the real warehouse.

Each takes a session and a location that holds the extracts and, where the job needs one, the
warehouse. It runs the real job on a throwaway copy in the cluster's checkpoint folder and returns
what was published there, read back from the files.
"""
