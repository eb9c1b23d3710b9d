"""Jobs that write their results to storage, then read them back and return them.

Each job writes to subdirectories of its ``output_dir``, which defaults to a new directory in the
cluster's shared storage.
"""
